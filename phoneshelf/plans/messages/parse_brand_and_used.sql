-- uses: decoded_messages
SELECT msg_offset,
       CASE WHEN word = 'OPPO' THEN 'Oppo'
            WHEN contains(word, 'Bkav') THEN 'Bphone'
            WHEN word = 'Thành' THEN 'Thành Hưng'
            ELSE word END AS hang_dien_thoai,
       contains(lower(ten), 'cũ') OR contains(lower(loai_dien_thoai), 'cũ') AS la_dien_thoai_cu
FROM (
    SELECT *, regexp_extract(replace(ten, 'Điện thoại', ''),
                             '^[\s\pZ]*([^ ]*?)[\s\pZ]*( |$)', 1) AS word
    FROM decoded_messages
    WHERE ten IS NOT NULL
)
