SELECT order_item_id, delivery_status,
       CASE WHEN delivery_status = 'Late delivery' THEN 1 ELSE 0 END AS is_late
FROM lines
WHERE delivery_status IN ('Late delivery', 'Advance shipping', 'Shipping on time')
