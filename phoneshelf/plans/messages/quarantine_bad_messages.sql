-- uses: explode_variants
SELECT msg_offset, sent_at,
       CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'no_payload'
            WHEN NOT is_object THEN 'malformed'
            WHEN coalesce(ten, loai_dien_thoai, thoi_gian_bao_hanh, thong_so_ky_thuat, danh_gia,
                          so_luong_binh_luan, duong_dan, variants::VARCHAR) IS NULL THEN 'foreign'
            WHEN ten IS NULL OR loai_dien_thoai IS NULL THEN 'incomplete'
            WHEN ten = 'Điện thoại Xiaomi SU7 (Ô tô điện chạy 800km/1 lần sạc)'
              OR loai_dien_thoai IN ('Apple Watch', 'Máy Chơi Game PC') THEN 'excluded'
            ELSE 'no_variants' END AS reason,
       octet_length(payload)::INTEGER AS payload_bytes
FROM decoded_messages ANTI JOIN explode_variants USING (msg_offset)
