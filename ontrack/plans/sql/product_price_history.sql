, sold AS (
  SELECT *, CASE WHEN regexp_full_match(order_date_dateorders, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
            THEN try_strptime(order_date_dateorders, '%m/%d/%Y %H:%M') END AS ordered, CAST(product_price AS DECIMAL(10,2)) AS price FROM lines
), marked AS (
  SELECT *, CAST(lag(price) OVER w IS DISTINCT FROM price OR row_number() OVER w = 1 AS INT) AS starts
  FROM sold WHERE ordered IS NOT NULL WINDOW w AS (PARTITION BY product_card_id ORDER BY ordered, src_pos)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY product_card_id ORDER BY ordered, src_pos ROWS UNBOUNDED PRECEDING) AS period
  FROM marked
)
SELECT product_card_id, CAST(period AS INT) AS period, any_value(price) AS product_price, min(ordered) AS valid_from,
       lead(min(ordered)) OVER (PARTITION BY product_card_id ORDER BY period) AS valid_to,
       count(*) AS lines, sum(order_item_quantity) AS units, CAST(sum(sales) AS DECIMAL(22,2)) AS sales
FROM numbered GROUP BY product_card_id, period
