-- uses: filled_numbers
SELECT attribute,
       (row_number() OVER (PARTITION BY attribute ORDER BY count(*) DESC, number))::INTEGER
           AS popularity_rank,
       number AS attribute_value, count(*) AS listing_count
FROM filled_numbers
GROUP BY attribute, number
QUALIFY popularity_rank
        <= MAP {'ram': 5, 'bo_nho_trong': 5, 'cong_suat_sac': 10, 'tan_so_quet': 4}[attribute]
