-- uses: decoded_messages
SELECT msg_offset,
       CASE WHEN runs = ['30'] THEN 1
            WHEN runs[1:2] = ['6', '12'] THEN 12
            WHEN runs[1:2] = ['12', '12'] THEN 24
            ELSE coalesce(try_cast(runs[1] AS INTEGER), 0) END AS thoi_gian_bao_hanh,
       try_cast(regexp_extract(danh_gia, '-?\d+(\.\d+)?') AS DOUBLE) AS danh_gia,
       try_cast(CASE WHEN count_type = 'BIGINT' THEN so_luong_binh_luan
                     ELSE regexp_extract(so_luong_binh_luan, '^[\s\pZ]*(\d+)[\s\pZ]*$', 1)
                END AS BIGINT) AS so_luong_binh_luan
FROM (SELECT *, regexp_extract_all(thoi_gian_bao_hanh, '\d+') AS runs FROM decoded_messages)
WHERE ten IS NOT NULL
