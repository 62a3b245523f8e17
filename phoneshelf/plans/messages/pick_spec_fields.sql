-- uses: decoded_messages
SELECT msg_offset,
       sheet ->> '$."Màn hình:"' AS man_hinh,
       sheet ->> '$."Hệ điều hành:"' AS he_dieu_hanh,
       sheet ->> '$."Camera sau:"' AS camera_sau,
       sheet ->> '$."Camera trước:"' AS camera_truoc,
       sheet ->> '$."CPU:"' AS cpu,
       sheet ->> '$."RAM:"' AS ram,
       sheet ->> '$."Bộ nhớ trong:"' AS bo_nho_trong,
       sheet ->> '$."Thẻ SIM:"' AS the_sim,
       sheet ->> '$."Dung lượng pin:"' AS dung_luong_pin,
       sheet ->> '$."Thiết kế:"' AS thiet_ke
FROM decoded_messages
WHERE ten IS NOT NULL
