, grid AS (SELECT unnest(range(20, 81, 2)) AS cutoff_h), c AS (
  SELECT s.model_name, g.cutoff_h,
         count_if(is_late = 1 AND score_h >= cutoff_h) AS tp, count_if(is_late <> 1 AND score_h >= cutoff_h) AS fp,
         count_if(is_late = 1 AND score_h < cutoff_h) AS fn, count_if(is_late <> 1 AND score_h < cutoff_h) AS tn
  FROM s JOIN grid g ON true GROUP BY s.model_name, g.cutoff_h
)
SELECT model_name, CAST(cutoff_h / 100 AS DECIMAL(3,2)) AS cutoff,
       CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn, CAST(tn AS BIGINT) AS tn,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE CAST(2 * tp AS DOUBLE) / (2 * tp + fp + fn) END AS f1,
       CAST(25 * fp + 150 * fn AS BIGINT) AS cost
FROM c ORDER BY model_name, cutoff
