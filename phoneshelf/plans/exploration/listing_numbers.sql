-- uses: dedupe_listings
-- Every numeric cell of the distinct listings.
SELECT attribute, number::DOUBLE AS number
FROM dedupe_listings
UNPIVOT INCLUDE NULLS (number FOR attribute IN (
    thoi_gian_bao_hanh, danh_gia, so_luong_binh_luan, gia_moi, gia_cu, ram, bo_nho_trong,
    dung_luong_pin, kich_thuoc_man_hinh, tan_so_quet, do_sang_man_hinh, so_the_sim, cong_suat_sac
))
