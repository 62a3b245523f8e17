SELECT * REPLACE (
    nullif(ten, '') AS ten, nullif(loai_dien_thoai, '') AS loai_dien_thoai,
    nullif(duong_dan, '') AS duong_dan, nullif(mau_sac, '') AS mau_sac,
    nullif(he_dieu_hanh, '') AS he_dieu_hanh, nullif(cpu, '') AS cpu,
    nullif(thiet_ke, '') AS thiet_ke, nullif(hang_dien_thoai, '') AS hang_dien_thoai,
    nullif(loai_man_hinh, '') AS loai_man_hinh, nullif(loai_pin, '') AS loai_pin,
    nullif(do_phan_giai_cam_sau, '') AS do_phan_giai_cam_sau,
    nullif(do_phan_giai_cam_truoc, '') AS do_phan_giai_cam_truoc
)
FROM phone_listings
