SELECT * FROM order_lines_raw
QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY src_pos) = 1
