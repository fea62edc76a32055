-- Shared prefix: hold-out rows with a score, the score in exact hundredths.
WITH s AS (
  SELECT order_item_id, model_name, is_late, score, CAST(round(score * 100) AS INTEGER) AS score_h
  FROM holdout_scores WHERE score IS NOT NULL
)
