-- Overall review count and positive share of each detail page (second summary block if two).
WITH p AS (
    SELECT page_id,
           regexp_extract_all(html, '<div\b[^>]*\bclass="(?:[^"]*\s)?user_reviews_summary_row(?:\s[^"]*)?"[^>]*>', 0) AS tips
    FROM store_pages WHERE contains(url, '/app/')),
c AS (
    SELECT page_id,
           regexp_extract(CASE WHEN len(tips) >= 2 THEN tips[2] ELSE tips[1] END, 'data-tooltip-html="([^"]*)"', 1) AS tip
    FROM p),
v AS (
    SELECT page_id,
           TRY_CAST(replace(regexp_extract(tip, 'of the ([0-9][0-9,]*) user', 1), ',', '') AS DOUBLE) AS total,
           TRY_CAST(regexp_extract(tip, '([0-9]+(?:\.[0-9])?)%', 1) AS DOUBLE) AS percent
    FROM c)
SELECT page_id, total, percent, percent / 100.0 * total AS pos_ratings, (100.0 - percent) / 100.0 * total AS neg_ratings
FROM v
