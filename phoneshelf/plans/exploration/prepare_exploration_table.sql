-- uses: imputation_values, base_colours, bucketed_brands, camera_totals
SELECT listing.* EXCLUDE (copies, fills) REPLACE (
           colour AS mau_sac,
           coalesce(gia_moi, gia_cu, -1) AS gia_moi,
           coalesce(gia_cu, gia_moi, -1) AS gia_cu,
           coalesce(cpu, 'Unknown') AS cpu,
           coalesce(ram, fills['ram']) AS ram,
           coalesce(bo_nho_trong, fills['bo_nho_trong']) AS bo_nho_trong,
           coalesce(dung_luong_pin, fills['dung_luong_pin']) AS dung_luong_pin,
           brand AS hang_dien_thoai,
           coalesce(tan_so_quet, fills['tan_so_quet']) AS tan_so_quet,
           coalesce(do_sang_man_hinh, fills['do_sang_man_hinh']) AS do_sang_man_hinh,
           coalesce(loai_man_hinh, 'Unknown') AS loai_man_hinh,
           coalesce(loai_pin, 'Không xác định') AS loai_pin,
           coalesce(cong_suat_sac, fills['cong_suat_sac']) AS cong_suat_sac
       ),
       brand_group, rear_total, front_total
FROM (
    SELECT *, (SELECT map(list(column_name), list(fill_value)) FROM imputation_values) AS fills
    FROM dedupe_listings
) listing
JOIN base_colours USING (row_id)
JOIN camera_totals USING (row_id)
LEFT JOIN bucketed_brands USING (row_id)
