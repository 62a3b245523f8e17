-- uses: dedupe_listings
SELECT count(*) AS total_count,
       count(*) FILTER (gia_cu > gia_moi) AS discounted_count,
       count(*) FILTER (coalesce(gia_cu, gia_moi, -1) = -1) AS negotiable_count,
       count(*) FILTER (la_dien_thoai_cu) AS used_count
FROM dedupe_listings
