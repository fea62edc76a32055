, orders AS (
  SELECT order_id, arg_min(customer_id, src_pos) AS customer_id, arg_min(struct_pack(t := CASE WHEN regexp_full_match(order_date_dateorders, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
            THEN try_strptime(order_date_dateorders, '%m/%d/%Y %H:%M') END), src_pos).t AS ordered,
         CASE WHEN bool_or(delivery_status = 'Late delivery') THEN 'late'
              WHEN bool_or(delivery_status = 'Shipping canceled') THEN 'cancelled' ELSE 'other' END AS outcome
  FROM lines GROUP BY order_id
), waits AS (
  SELECT outcome, ordered, min(epoch(later) - epoch(ordered)) AS wait FROM (
    SELECT a.order_id, a.outcome, a.ordered, b.ordered AS later FROM orders a
    LEFT JOIN orders b ON a.customer_id = b.customer_id AND b.ordered > a.ordered WHERE a.ordered IS NOT NULL
  ) GROUP BY order_id, outcome, ordered
), counted AS (
  SELECT outcome, count(*) AS orders, count_if(wait <= 90 * 86400) AS reordered,
         CAST(sum(wait) FILTER (wait <= 90 * 86400) AS HUGEINT) AS seconds
  FROM waits WHERE ordered <= (SELECT max(ordered) FROM orders) - INTERVAL 90 DAY GROUP BY outcome
)
SELECT outcome, orders, reordered, CAST((20000 * reordered + orders) // (2 * orders) AS DOUBLE) / 100 AS reorder_pct,
       CASE WHEN reordered > 0 THEN
         CAST((200 * seconds + 86400 * reordered) // (2 * 86400 * reordered) AS DOUBLE) / 100 END AS avg_days_to_next
FROM counted
