-- uses: camera_totals
WITH offers AS (
    SELECT min(row_id) AS row_id,
           * EXCLUDE (row_id, duong_dan, loai_dien_thoai, mau_sac, thiet_ke, cpu)
    FROM phone_listings
    GROUP BY ALL
), complete AS (
    SELECT * FROM offers WHERE COLUMNS(* EXCLUDE (gia_cu, do_sang_man_hinh)) IS NOT NULL
)
SELECT row_id, ten, thoi_gian_bao_hanh, danh_gia, so_luong_binh_luan, gia_moi, ram, bo_nho_trong,
       dung_luong_pin, la_dien_thoai_cu::INTEGER AS la_dien_thoai_cu, kich_thuoc_man_hinh,
       tan_so_quet, so_the_sim, cong_suat_sac,
       rear_total AS do_phan_giai_cam_sau, front_total AS do_phan_giai_cam_truoc,
       coalesce(try_cast(regexp_extract(he_dieu_hanh, '^Android (\d+)$', 1) AS INTEGER), 0)
           AS android_version,
       coalesce(try_cast(regexp_extract(he_dieu_hanh, '^iOS (\d+)$', 1) AS INTEGER), 0)
           AS ios_version,
       ['hang_dien_thoai_' || hang_dien_thoai, 'loai_man_hinh_' || loai_man_hinh,
        'loai_pin_' || loai_pin] AS indicators
FROM complete JOIN camera_totals USING (row_id)
