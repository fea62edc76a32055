, agg AS (
  SELECT market AS origin_market, customer_country AS destination_country, count(*) AS n,
         sum(delay) AS delay_sum, count(delay) AS delay_n,
         count_if(delivery_status = 'Late delivery') AS late
  FROM lines GROUP BY market, customer_country
)
SELECT origin_market, destination_country, CAST(n AS BIGINT) AS shipment_count,
       CASE WHEN delay_n > 0 THEN sign(delay_sum) * CAST((200 * abs(delay_sum) + delay_n) // (2 * delay_n) AS DOUBLE) / 100 END AS avg_delay_days,
       CAST((20000 * late + n) // (2 * n) AS DOUBLE) / 100 AS late_pct
FROM agg WHERE n >= 50
ORDER BY avg_delay_days DESC NULLS LAST, origin_market NULLS FIRST, destination_country NULLS FIRST
LIMIT 20
