-- Shared prefix: the first row (lowest src_pos) of every order line, with money as exact decimals.
WITH lines AS (
  SELECT * REPLACE (
           CAST(sales AS DECIMAL(12,2)) AS sales,
           CAST(order_profit_per_order AS DECIMAL(12,2)) AS order_profit_per_order,
           CAST(order_item_profit_ratio AS DECIMAL(6,4)) AS order_item_profit_ratio),
         days_for_shipping_real - days_for_shipment_scheduled AS delay
  FROM order_lines_raw
  QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY src_pos) = 1
)
