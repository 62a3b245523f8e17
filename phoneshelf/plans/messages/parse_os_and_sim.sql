-- uses: pick_spec_fields
SELECT msg_offset,
       CASE WHEN version IS NULL THEN 'Khác'
            WHEN contains(lower(he_dieu_hanh), 'android') THEN 'Android ' || version
            WHEN contains(lower(he_dieu_hanh), 'ios') THEN 'iOS ' || version
            ELSE 'Khác' END AS he_dieu_hanh,
       CASE WHEN regexp_matches(lower(the_sim), '2|dual|kép') THEN 2
            WHEN contains(lower(the_sim), 'không') THEN 0
            WHEN the_sim IS NOT NULL THEN 1 END AS so_the_sim
FROM (
    SELECT *, try_cast(regexp_extract(he_dieu_hanh, '\d+') AS HUGEINT) AS version
    FROM pick_spec_fields
)
