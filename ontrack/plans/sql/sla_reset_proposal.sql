, modes AS (
  SELECT shipping_mode AS shipping_mode_name, count(*) AS volume,
         count_if(days_for_shipping_real <= days_for_shipment_scheduled) AS on_time
  FROM lines WHERE shipping_mode IS NOT NULL GROUP BY ALL
), promised AS (
  SELECT shipping_mode AS shipping_mode_name, days_for_shipment_scheduled AS promised_days
  FROM lines WHERE days_for_shipment_scheduled IS NOT NULL GROUP BY shipping_mode, days_for_shipment_scheduled
  QUALIFY row_number() OVER (PARTITION BY shipping_mode ORDER BY count(*) DESC, days_for_shipment_scheduled) = 1
), days AS (
  SELECT DISTINCT shipping_mode AS shipping_mode_name, days_for_shipping_real AS d FROM lines
), kept AS (
  SELECT shipping_mode_name, d AS proposed_days,
         (SELECT count(*) FROM lines WHERE shipping_mode = shipping_mode_name AND days_for_shipping_real <= d) AS kept
  FROM days JOIN modes USING (shipping_mode_name)
  WHERE 10 * kept >= 9 * volume
  QUALIFY row_number() OVER (PARTITION BY shipping_mode_name ORDER BY d) = 1
)
SELECT shipping_mode_name, volume, promised_days,
       CAST((20000 * on_time + volume) // (2 * volume) AS DOUBLE) / 100 AS on_time_pct, proposed_days,
       CAST((20000 * kept + volume) // (2 * volume) AS DOUBLE) / 100 AS proposed_on_time_pct,
       proposed_days - promised_days AS change_days
FROM modes LEFT JOIN promised USING (shipping_mode_name) LEFT JOIN kept USING (shipping_mode_name)
