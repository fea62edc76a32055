, agg AS (
  SELECT count(*) AS n,
         count(DISTINCT order_id) AS orders,
         count_if(days_for_shipping_real <= days_for_shipment_scheduled
                  AND delivery_status <> 'Shipping canceled') AS otif,
         count_if(delivery_status = 'Late delivery') AS late,
         count_if(delivery_status = 'Shipping canceled') AS cancelled,
         sum(delay) AS delay_sum, count(delay) AS delay_n,
         stddev_pop(delay) AS delay_sd,
         sum(sales) AS sales, sum(order_profit_per_order) AS profit
  FROM lines
)
SELECT CAST(n AS BIGINT) AS total_order_lines,
       CAST(orders AS BIGINT) AS total_orders,
       CASE WHEN n > 0 THEN CAST((20000 * otif + n) // (2 * n) AS DOUBLE) / 100 END AS otif_rate_pct,
       CASE WHEN n > 0 THEN CAST((20000 * late + n) // (2 * n) AS DOUBLE) / 100 END AS late_delivery_rate_pct,
       CASE WHEN n > 0 THEN CAST((20000 * cancelled + n) // (2 * n) AS DOUBLE) / 100 END AS cancellation_rate_pct,
       CASE WHEN delay_n > 0 THEN sign(delay_sum) * CAST((200 * abs(delay_sum) + delay_n) // (2 * delay_n) AS DOUBLE) / 100 END
         AS avg_transit_variance_days,
       round(delay_sd, 2) AS stddev_transit_variance,
       CAST(sales AS DECIMAL(22,2)) AS total_sales,
       CAST(profit AS DECIMAL(22,2)) AS total_profit,
       CASE WHEN sales <> 0 THEN sign(profit) * sign(sales) *
         CAST((20000 * abs(CAST(profit * 100 AS HUGEINT)) + abs(CAST(sales * 100 AS HUGEINT)))
              // (2 * abs(CAST(sales * 100 AS HUGEINT))) AS DOUBLE) / 100 END AS overall_margin_pct
FROM agg
