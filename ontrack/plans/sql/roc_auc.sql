, c AS (
  SELECT model_name, score_h, count_if(is_late = 1) AS pos, count_if(is_late <> 1) AS neg
  FROM s GROUP BY model_name, score_h
), b AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_name ORDER BY score_h
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
  FROM c
), a AS (
  SELECT model_name, sum(pos) AS p, sum(neg) AS n, sum(pos * (2 * neg_below + neg)) AS twice FROM b GROUP BY model_name
)
SELECT model_name, CAST(p + n AS BIGINT) AS rows, CAST(p AS BIGINT) AS positives,
       CASE WHEN p > 0 AND n > 0 THEN CAST(twice AS DOUBLE) / (CAST(p AS DOUBLE) * n * 2) END AS roc_auc
FROM a
