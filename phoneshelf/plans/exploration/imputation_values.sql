-- uses: attribute_value_counts
WITH by_frequency AS (
    SELECT attribute,
           min(attribute_value) FILTER (frequency_rank = 1) AS commonest,
           avg(attribute_value) FILTER (frequency_rank <= 10) AS mean_of_ten,
           first(attribute_value ORDER BY listing_count, attribute_value) AS rarest
    FROM attribute_value_counts
    GROUP BY attribute
), overall AS (
    SELECT attribute, avg(number) AS mean, count(*) - count(number) AS missing_count
    FROM listing_numbers
    WHERE attribute IN ('ram', 'bo_nho_trong', 'dung_luong_pin', 'cong_suat_sac',
                        'do_sang_man_hinh', 'tan_so_quet')
    GROUP BY attribute
)
SELECT attribute AS column_name,
       CASE attribute WHEN 'dung_luong_pin' THEN mean_of_ten
                      WHEN 'cong_suat_sac' THEN rarest
                      WHEN 'do_sang_man_hinh' THEN round_even(mean, 2)
                      WHEN 'tan_so_quet' THEN round_even(mean, 0)
                      ELSE commonest END AS fill_value,
       missing_count
FROM overall LEFT JOIN by_frequency USING (attribute)
