-- uses: filled_numbers
-- The values behind the histograms.
SELECT * FROM filled_numbers
WHERE attribute IN ('thoi_gian_bao_hanh', 'danh_gia', 'so_luong_binh_luan', 'kich_thuoc_man_hinh',
                    'dung_luong_pin', 'do_sang_man_hinh', 'rear_total', 'front_total')
