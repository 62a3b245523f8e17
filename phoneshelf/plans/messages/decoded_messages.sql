-- Every message with the fields of its product record.
WITH texts AS (
    SELECT *, try(decode(payload)) AS text FROM phone_messages
), objects AS (
    SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS record FROM texts
), nested AS (
    SELECT *, record -> '$."Màu sắc - Phiên bản bộ nhớ - Giá tương ứng"' AS offered FROM objects
)
SELECT msg_offset, sent_at, payload,
       (sent_at AT TIME ZONE 'UTC')::DATE AS crawl_day,
       record IS NOT NULL AS is_object,
       record ->> '$."Tên sản phẩm"' AS ten,
       record ->> '$."Loại điện thoại"' AS loai_dien_thoai,
       CASE WHEN json_type(offered) = 'ARRAY'
             AND list_has_all(['ARRAY', 'NULL'], json_type(offered, '$[*]'))
            THEN from_json(offered, '[["VARCHAR"]]') END AS variants,
       record ->> '$."Thời gian bảo hành"' AS thoi_gian_bao_hanh,
       record ->> '$."Thông số kỹ thuật"' AS thong_so_ky_thuat,
       json_type(record, '$."Thông số kỹ thuật"') AS sheet_type,
       record ->> '$."Đánh giá"' AS danh_gia,
       record ->> '$."Số lượt đánh giá và hỏi đáp"' AS so_luong_binh_luan,
       json_type(record, '$."Số lượt đánh giá và hỏi đáp"') AS count_type,
       record ->> '$."Đường dẫn"' AS duong_dan,
       CASE WHEN try(json_type(thong_so_ky_thuat)) = 'OBJECT' THEN thong_so_ky_thuat END AS sheet
FROM nested
