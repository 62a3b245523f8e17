-- uses: decoded_messages
SELECT msg_offset, (place - 1)::INTEGER AS variant_pos, ten, duong_dan,
       texts[1] AS mau_sac, texts[2] AS phien_ban_bo_nho, texts[3] AS gia_moi, texts[4] AS gia_cu
FROM (
    SELECT *, unnest(variants) AS texts, generate_subscripts(variants, 1) AS place
    FROM decoded_messages
    WHERE ten <> 'Điện thoại Xiaomi SU7 (Ô tô điện chạy 800km/1 lần sạc)'
      AND loai_dien_thoai NOT IN ('Apple Watch', 'Máy Chơi Game PC')
)
