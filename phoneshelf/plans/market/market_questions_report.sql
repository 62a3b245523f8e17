-- uses: discount_comment_trend, rating_by_warranty, top_models_of_top_brands
-- uses: spec_price_correlations, design_term_counts, brand_mean_price
SELECT 'discount' AS question, 'correlation' AS label, correlation AS answer
FROM discount_comment_trend
UNION ALL SELECT 'warranty', 'correlation', max(correlation) FROM rating_by_warranty
UNION ALL SELECT 'brands', hang_dien_thoai, comment_total FROM top_brands_by_comments
UNION ALL SELECT 'models', ten, max(so_luong_binh_luan) FROM top_models_of_top_brands GROUP BY ten
UNION ALL SELECT 'specs', feature, correlation FROM spec_price_correlations
UNION ALL SELECT 'design', term, term_count FROM design_term_counts
UNION ALL SELECT 'brand_price', hang_dien_thoai, mean_price FROM brand_mean_price
