-- One row per search-result anchor of the saved store search pages.
WITH p AS (
    SELECT page_id,
           regexp_extract_all(html, '(?s)<a\b[^>]*\bclass="(?:[^"]*\s)?search_result_row(?:\s[^"]*)?"[^>]*>.*?</a>', 0) AS anchors
    FROM store_pages WHERE contains(url, '/search/')),
a AS (
    SELECT page_id, unnest(anchors) AS a, unnest(range(len(anchors))) AS pos FROM p)
SELECT page_id, CAST(pos AS INTEGER) AS position,
       regexp_extract(a, '^<a\b[^>]*\bhref="([^"]*)"', 1) AS href,
       regexp_replace(regexp_replace(
           regexp_extract(a, '(?s)<span\b[^>]*\bclass="(?:[^"]*\s)?title(?:\s[^"]*)?"[^>]*>(.*?)</span>', 1),
           '<[^>]*>', '', 'g'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS title,
       nullif(regexp_replace(regexp_replace(
           regexp_extract(a, '(?s)<div\b[^>]*\bclass="(?:[^"]*\s)?search_released(?:\s[^"]*)?"[^>]*>(.*?)</div>', 1),
           '<[^>]*>', '', 'g'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS released
FROM a
