-- One row per data row of each studio-list table, tagged commercial or indie.
WITH p AS (
    SELECT page_id, url,
           regexp_extract_all(
               regexp_extract(html, '(?s)<table\b[^>]*\bclass="(?:[^"]*\s)?wikitable(?:\s[^"]*)?"[^>]*>(.*?)</table>', 1),
               '(?s)<tr\b[^>]*>(.*?)</tr>', 1) AS trs
    FROM store_pages WHERE contains(url, 'List_of_')),
r AS (
    SELECT page_id, url, unnest(trs[2:]) AS tr, unnest(range(greatest(len(trs) - 1, 0))) AS pos FROM p),
c AS (
    SELECT page_id, url, pos, regexp_extract_all(tr, '(?s)<td\b[^>]*>(.*?)</td>', 1) AS cells FROM r)
SELECT page_id, CAST(pos AS INTEGER) AS position,
       nullif(regexp_replace(regexp_replace(cells[1], '<[^>]*>', '', 'g'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS developer_name,
       nullif(regexp_replace(regexp_replace(cells[2], '<[^>]*>', '', 'g'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS city,
       nullif(regexp_replace(regexp_replace(cells[3], '<[^>]*>', '', 'g'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS administrative_division,
       nullif(regexp_replace(regexp_replace(cells[4], '<[^>]*>', '', 'g'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS country,
       nullif(regexp_replace(regexp_replace(cells[5], '<[^>]*>', '', 'g'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS established_since,
       nullif(regexp_replace(regexp_replace(cells[6], '<[^>]*>', '', 'g'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS notable_games,
       nullif(regexp_replace(regexp_replace(cells[7], '<[^>]*>', '', 'g'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS notes,
       CASE WHEN contains(url, 'List_of_indie') THEN 'indie' ELSE 'commercial' END AS developer_type
FROM c
