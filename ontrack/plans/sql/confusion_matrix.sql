, c AS (
  SELECT model_name,
         count_if(is_late <> 1 AND score_h <= 50) AS tn, count_if(is_late <> 1 AND score_h > 50) AS fp,
         count_if(is_late = 1 AND score_h <= 50) AS fn, count_if(is_late = 1 AND score_h > 50) AS tp
  FROM s GROUP BY model_name
)
SELECT model_name, CAST(tn AS BIGINT) AS tn, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn, CAST(tp AS BIGINT) AS tp,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE CAST(2 * tp AS DOUBLE) / (2 * tp + fp + fn) END AS f1
FROM c
