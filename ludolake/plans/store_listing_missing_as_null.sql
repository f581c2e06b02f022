-- The scraped store table with NaN and the text spellings of missing as NULL.
SELECT ingest_seq,
       CASE WHEN title1 IN ('NA', 'NaN', 'nan', 'NULL', '') THEN NULL ELSE title1 END AS title1,
       CASE WHEN title IN ('NA', 'NaN', 'nan', 'NULL', '') THEN NULL ELSE title END AS title,
       CASE WHEN publisher IN ('NA', 'NaN', 'nan', 'NULL', '') THEN NULL ELSE publisher END AS publisher,
       CASE WHEN franchise IN ('NA', 'NaN', 'nan', 'NULL', '') THEN NULL ELSE franchise END AS franchise,
       CASE WHEN isnan(tot_ratings) THEN NULL ELSE tot_ratings END AS tot_ratings,
       CASE WHEN isnan(pos_ratings_perc) THEN NULL ELSE pos_ratings_perc END AS pos_ratings_perc,
       CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS revenue
FROM store_listing_raw
