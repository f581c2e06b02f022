-- Review totals of the cleaned scraped store table beside recommendation counts of the cleaned
-- store details, by app id (full outer join; the id comes from the scraped side only).
WITH listing AS (
    SELECT ingest_seq,
           TRY_CAST(nullif(regexp_extract(link, '/app/([0-9]+)', 1), '') AS BIGINT) AS steam_app_id,
           regexp_replace(
               replace(regexp_replace(replace(title, 'â„¢', ''), '[™®]', '', 'g'), chr(160), ' '),
               '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS title,
           CASE WHEN isnan(tot_ratings) THEN NULL ELSE tot_ratings END AS total_ratings
    FROM store_listing_raw
    WHERE title IS NOT NULL),
by_title AS (
    SELECT * FROM listing QUALIFY row_number() OVER (PARTITION BY title ORDER BY ingest_seq) = 1),
by_id AS (
    SELECT * FROM by_title QUALIFY row_number() OVER (PARTITION BY steam_app_id ORDER BY ingest_seq) = 1),
details AS (
    SELECT steam_appid AS steam_app_id, CAST(recommendations_total AS DOUBLE) AS total_nr_recommendations
    FROM store_details_raw
    QUALIFY row_number() OVER (PARTITION BY steam_appid ORDER BY ingest_seq) = 1)
SELECT l.steam_app_id, l.total_ratings, d.total_nr_recommendations
FROM by_id l FULL OUTER JOIN details d ON l.steam_app_id = d.steam_app_id
