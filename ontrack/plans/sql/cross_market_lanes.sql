, markets AS (
  SELECT customer_id, customer_market AS destination_market FROM customer_markets
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
), agg AS (
  SELECT market AS origin_market, destination_market, count(*) AS n,
         count_if(days_for_shipping_real <= days_for_shipment_scheduled
                  AND delivery_status <> 'Shipping canceled') AS otif,
         count(*) FILTER (delivery_status = 'Late delivery') AS late,
         sum(delay) AS delay_sum, count(delay) AS delay_n, sum(sales) AS sales
  FROM lines LEFT JOIN markets USING (customer_id) GROUP BY ALL
)
SELECT origin_market, destination_market,
       CAST(coalesce(origin_market <> destination_market, false) AS INT) AS is_international, n AS lines,
       CAST((20000 * otif + n) // (2 * n) AS DOUBLE) / 100 AS otif_rate_pct,
       CAST((20000 * late + n) // (2 * n) AS DOUBLE) / 100 AS late_pct,
       CASE WHEN delay_n > 0 THEN sign(delay_sum) * CAST((200 * abs(delay_sum) + delay_n) // (2 * delay_n) AS DOUBLE) / 100 END AS avg_delay_days,
       CAST(sales AS DECIMAL(22,2)) AS total_sales
FROM agg
