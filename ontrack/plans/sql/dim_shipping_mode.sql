SELECT CAST(row_number() OVER (ORDER BY first_pos) AS BIGINT) AS shipping_mode_key, shipping_mode AS shipping_mode_name
FROM (SELECT shipping_mode, min(src_pos) AS first_pos FROM order_lines_raw
      WHERE shipping_mode IS NOT NULL GROUP BY shipping_mode)
