-- uses: cpu_scores, camera_totals
WITH scored AS (
    SELECT row_id, gia_moi,
           try_cast(regexp_extract(he_dieu_hanh, '^(Android|iOS) (\d+)$', 2) AS DOUBLE)
               + if(he_dieu_hanh LIKE 'Android%', 0.5, 0) AS os_score,
           cpu_score, ram, bo_nho_trong, dung_luong_pin,
           nullif(count(loai_man_hinh) OVER (PARTITION BY loai_man_hinh), 0) AS screen_score,
           kich_thuoc_man_hinh, tan_so_quet, do_sang_man_hinh,
           coalesce(so_the_sim, min(so_the_sim) OVER ()) AS so_the_sim,
           list_position(['Li-Ion', 'Li-Po', 'Si/C'], loai_pin) AS battery_score, cong_suat_sac,
           if(len(front_list) = 0, 0, front_total + 1 / len(front_list)) AS front_score,
           if(len(rear_list) = 0, 0, rear_total + 1 / len(rear_list)) AS rear_score
    FROM phone_listings JOIN cpu_scores USING (row_id) JOIN camera_totals USING (row_id)
)
SELECT row_id, gia_moi,
       coalesce(COLUMNS(* EXCLUDE (row_id, gia_moi)),
                avg(COLUMNS(* EXCLUDE (row_id, gia_moi))) OVER ())
FROM scored
