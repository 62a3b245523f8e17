-- uses: decoded_messages
SELECT spec_label, count(*) AS message_count, count(DISTINCT duong_dan) AS product_count,
       min(sent_at) AS first_seen, max(sent_at) AS last_seen,
       spec_label IN ('Màn hình:', 'Hệ điều hành:', 'Camera sau:', 'Camera trước:', 'CPU:', 'RAM:',
                      'Bộ nhớ trong:', 'Thẻ SIM:', 'Dung lượng pin:', 'Thiết kế:') AS is_picked
FROM (SELECT *, unnest(json_keys(sheet)) AS spec_label FROM decoded_messages)
WHERE sheet_type = 'VARCHAR'
GROUP BY spec_label
