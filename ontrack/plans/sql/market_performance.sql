, agg AS (
  SELECT market, count(*) AS n,
         count_if(days_for_shipping_real <= days_for_shipment_scheduled
                  AND delivery_status <> 'Shipping canceled') AS otif,
         sum(delay) AS delay_sum, count(delay) AS delay_n,
         sum(sales) AS sales, sum(order_profit_per_order) AS profit
  FROM lines GROUP BY market
)
SELECT market, CAST(n AS BIGINT) AS volume,
       CAST((20000 * otif + n) // (2 * n) AS DOUBLE) / 100 AS otif_rate_pct,
       CASE WHEN delay_n > 0 THEN sign(delay_sum) * CAST((200 * abs(delay_sum) + delay_n) // (2 * delay_n) AS DOUBLE) / 100 END AS avg_delay_days,
       CAST(sales AS DECIMAL(22,2)) AS total_sales,
       CAST(profit AS DECIMAL(22,2)) AS total_profit,
       CASE WHEN sales <> 0 THEN sign(profit) * sign(sales) *
         CAST((20000 * abs(CAST(profit * 100 AS HUGEINT)) + abs(CAST(sales * 100 AS HUGEINT)))
              // (2 * abs(CAST(sales * 100 AS HUGEINT))) AS DOUBLE) / 100 END AS margin_pct
FROM agg ORDER BY volume DESC, market
