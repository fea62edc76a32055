, agg AS (
  SELECT shipping_mode AS shipping_mode_name, count(*) AS n,
         count_if(days_for_shipping_real <= days_for_shipment_scheduled) AS on_time,
         sum(days_for_shipping_real) AS real_sum, count(days_for_shipping_real) AS real_n,
         sum(days_for_shipment_scheduled) AS sched_sum, count(days_for_shipment_scheduled) AS sched_n,
         sum(delay) AS delay_sum, count(delay) AS delay_n,
         count_if(delivery_status = 'Late delivery') AS late,
         sum(order_profit_per_order) AS profit,
         CAST(sum(order_item_profit_ratio) * 10000 AS HUGEINT) AS ratio_units, count(order_item_profit_ratio) AS ratio_n
  FROM lines WHERE shipping_mode IS NOT NULL GROUP BY shipping_mode
)
SELECT shipping_mode_name, CAST(n AS BIGINT) AS volume,
       CAST((20000 * on_time + n) // (2 * n) AS DOUBLE) / 100 AS on_time_pct,
       CASE WHEN real_n > 0 THEN sign(real_sum) * CAST((200 * abs(real_sum) + real_n) // (2 * real_n) AS DOUBLE) / 100 END AS avg_actual_days,
       CASE WHEN sched_n > 0 THEN sign(sched_sum) * CAST((200 * abs(sched_sum) + sched_n) // (2 * sched_n) AS DOUBLE) / 100 END AS avg_scheduled_days,
       CASE WHEN delay_n > 0 THEN sign(delay_sum) * CAST((200 * abs(delay_sum) + delay_n) // (2 * delay_n) AS DOUBLE) / 100 END AS avg_delay_days,
       CAST((20000 * late + n) // (2 * n) AS DOUBLE) / 100 AS late_pct,
       CAST(profit AS DECIMAL(22,2)) AS total_profit,
       CASE WHEN ratio_n > 0 THEN sign(ratio_units) * CAST((2 * abs(ratio_units) + ratio_n) // (2 * ratio_n) AS DOUBLE) / 10000 END AS avg_profit_ratio
FROM agg ORDER BY volume DESC, shipping_mode_name
