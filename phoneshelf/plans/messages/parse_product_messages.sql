-- uses: decoded_messages
SELECT msg_offset, ten, loai_dien_thoai, variants, thoi_gian_bao_hanh, thong_so_ky_thuat, danh_gia,
       so_luong_binh_luan, duong_dan
FROM decoded_messages
