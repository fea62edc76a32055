SELECT src_pos, order_item_id,
       CASE WHEN regexp_full_match(order_date_dateorders, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
            THEN try_strptime(order_date_dateorders, '%m/%d/%Y %H:%M') END AS order_date,
       CASE WHEN regexp_full_match(shipping_date_dateorders, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
            THEN try_strptime(shipping_date_dateorders, '%m/%d/%Y %H:%M') END AS shipping_date
FROM order_lines_raw
