-- uses: encode_spec_scores
SELECT feature, nullif(corr(score, gia_moi), 'NaN') AS correlation,
       (row_number() OVER (ORDER BY correlation DESC NULLS LAST, feature))::INTEGER AS feature_rank
FROM encode_spec_scores
UNPIVOT INCLUDE NULLS (score FOR feature IN (COLUMNS(* EXCLUDE (row_id, gia_moi))))
GROUP BY feature
