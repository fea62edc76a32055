SELECT order_item_id, model_name, score,
       CASE WHEN score_h >= 50 THEN 'LATE' ELSE 'ON-TIME' END AS prediction,
       CASE WHEN score_h >= 70 THEN 'high' WHEN score_h >= 40 THEN 'moderate' ELSE 'low' END AS risk_level
FROM s
