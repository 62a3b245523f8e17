-- uses: pick_spec_fields
SELECT msg_offset,
       coalesce([kind FOR kind IN ['Li-Po', 'Li-Ion', 'Si/C'] IF contains(text, lower(kind))][1], '')
           AS loai_pin,
       try_cast(regexp_extract(text, '(\d+(\.\d+)?)[\s\pZ]*mah', 1) AS DOUBLE) AS dung_luong_pin,
       try_cast(regexp_extract(text, '(\d+(\.\d+)?)[\s\pZ]*w', 1) AS DOUBLE) AS cong_suat_sac
FROM (SELECT msg_offset, lower(dung_luong_pin) AS text FROM pick_spec_fields)
