SELECT attribute, regr_count(gia_moi, size)::BIGINT AS pair_count,
       nullif(regr_slope(gia_moi, size), 'NaN') AS slope, regr_intercept(gia_moi, size) AS intercept,
       nullif(corr(gia_moi, size), 'NaN') ** 2 AS r2
FROM phone_listings UNPIVOT INCLUDE NULLS (size FOR attribute IN (ram, bo_nho_trong))
GROUP BY attribute
