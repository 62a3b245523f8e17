WITH chips AS (
    SELECT row_id, try_cast(regexp_extract(cpu, '\((\d+)[\s\pZ]*nm\)', 1) AS DOUBLE) AS nm,
           coalesce(list_sum([
               split_part(term, 'x', 1)::DOUBLE * try_cast(split_part(term, 'x', 2) AS DOUBLE)
               FOR term IN regexp_extract_all(cpu, '(\d+x[\d.]+)[\s\pZ]*GHz', 1)
           ]), 0) AS ghz
    FROM phone_listings
    WHERE gia_moi IS NOT NULL
)
SELECT row_id, coalesce(nm, avg(nm) OVER ()) AS process_nm,
       if(ghz = 0, avg(ghz) OVER (), ghz) AS clock_ghz,
       clock_ghz / nullif(process_nm, 0) AS cpu_score
FROM chips
