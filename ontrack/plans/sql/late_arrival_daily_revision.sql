WITH timed AS (
  SELECT *, CASE WHEN regexp_full_match(order_date_dateorders, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
            THEN try_strptime(order_date_dateorders, '%m/%d/%Y %H:%M') END AS ordered FROM order_lines_raw
), dated AS (
  SELECT *, CAST(ordered AS DATE) AS order_day FROM timed WHERE ordered IS NOT NULL
), timely AS (
  SELECT * FROM dated WHERE CAST(extracted_at AT TIME ZONE 'UTC' AS TIMESTAMP) < order_day + INTERVAL 31 DAY
  QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY extracted_at, src_pos) = 1
), admitted AS (
  SELECT * FROM dated QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY extracted_at, src_pos) = 1
), a AS (
  SELECT order_day, count(*) AS n, count(*) FILTER (delivery_status = 'Late delivery') AS late FROM timely GROUP BY order_day
), b AS (
  SELECT order_day, count(*) AS n, count(*) FILTER (delivery_status = 'Late delivery') AS late FROM admitted GROUP BY order_day
), rates AS (
  SELECT order_day, coalesce(a.n, 0) AS lines, CAST((20000 * a.late + a.n) // (2 * a.n) AS DOUBLE) / 100 AS late_pct,
         coalesce(b.n, 0) AS all_lines, CAST((20000 * b.late + b.n) // (2 * b.n) AS DOUBLE) / 100 AS all_late_pct
  FROM a FULL JOIN b USING (order_day)
)
SELECT *, round(all_late_pct - late_pct, 2) AS late_pct_change FROM rates
