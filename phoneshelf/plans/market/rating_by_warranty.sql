SELECT thoi_gian_bao_hanh, count(*) AS listing_count, avg(danh_gia) AS mean_rating,
       (SELECT nullif(regr_slope(danh_gia, thoi_gian_bao_hanh), 'NaN') FROM phone_listings) AS slope,
       (SELECT regr_intercept(danh_gia, thoi_gian_bao_hanh) FROM phone_listings) AS intercept,
       (SELECT nullif(corr(danh_gia, thoi_gian_bao_hanh), 'NaN') FROM phone_listings) AS correlation
FROM phone_listings
WHERE danh_gia IS NOT NULL
GROUP BY thoi_gian_bao_hanh
