SELECT order_item_id,
       CAST(delay AS INTEGER) AS delay_days,
       CASE WHEN days_for_shipping_real <= days_for_shipment_scheduled THEN 1 ELSE 0 END AS is_on_time,
       CASE WHEN days_for_shipping_real <= days_for_shipment_scheduled
             AND delivery_status <> 'Shipping canceled' THEN 1 ELSE 0 END AS is_otif,
       CASE WHEN delivery_status = 'Late delivery' THEN 1 ELSE 0 END AS is_late,
       CASE WHEN delivery_status = 'Shipping canceled' THEN 1 ELSE 0 END AS is_cancelled
FROM lines
