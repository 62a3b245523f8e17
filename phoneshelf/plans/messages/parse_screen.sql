-- uses: pick_spec_fields
WITH texts AS (
    SELECT msg_offset, lower(man_hinh) AS screen,
           regexp_extract(screen, '(\d+[.,]?\d*)[\s\pZ]*inches', 1) AS inches,
           regexp_extract(screen, '(\d+(\.\d+)?)[\s\pZ]*hz', 1) AS hz,
           try_cast(regexp_extract(screen, '(\d+(\.\d+)?)[\s\pZ]*nits', 1) AS DOUBLE) AS nits
    FROM pick_spec_fields
)
SELECT msg_offset,
       try_cast(replace(inches, ',', '.') AS DOUBLE) AS kich_thuoc_man_hinh,
       try_cast(hz AS DOUBLE) AS tan_so_quet,
       nits * if(nits < 50, 1000, 1) AS do_sang_man_hinh,
       [kind FOR kind IN ['AMOLED', 'OLED', 'LCD'] IF contains(screen, lower(kind))][1]
           AS loai_man_hinh
FROM texts
