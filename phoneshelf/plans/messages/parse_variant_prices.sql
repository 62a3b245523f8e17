-- uses: explode_variants
SELECT msg_offset, variant_pos,
       try_cast(regexp_extract(replace(gia_moi, '.', ''), '\d+') AS BIGINT) AS gia_moi,
       try_cast(regexp_extract(replace(gia_cu, '.', ''), '\d+') AS BIGINT) AS gia_cu
FROM explode_variants
