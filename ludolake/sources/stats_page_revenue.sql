-- Revenue text of each stats page's revenue block and its value ("million" scales by 1,000,000).
WITH p AS (
    SELECT page_id, url,
           regexp_extract(html, '(?s)<div\b[^>]*\bclass="(?:[^"]*\s)?revenue(?:\s[^"]*)?"[^>]*>(.*?)</div>', 1) AS block
    FROM store_pages WHERE contains(url, '/game/')),
t AS (
    SELECT page_id, url,
           CASE WHEN length(block) > 0 THEN
               regexp_replace(regexp_replace(
                   regexp_extract(block, '(?s)<p\b[^>]*\bclass="(?:[^"]*\s)?value(?:\s[^"]*)?"[^>]*>(.*?)</p>', 1),
                   '<[^>]*>', '', 'g'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') END AS revenue_text
    FROM p),
n AS (
    SELECT *, replace(regexp_extract(revenue_text, '\$\s*([0-9][0-9,]*(?:\.[0-9]+)?)', 1), ',', '') AS num FROM t)
SELECT page_id, url, revenue_text,
       CASE WHEN length(num) > 0 THEN
           CAST(CASE WHEN contains(revenue_text, 'million') THEN CAST(num AS DECIMAL(38, 6)) * 1000000
                     ELSE CAST(num AS DECIMAL(38, 6)) END AS DOUBLE) END AS revenue
FROM n
