-- Catalogue app ids whose details have not landed, in batches of 100 by ascending id.
WITH catalogue AS (
    SELECT DISTINCT CAST(json_extract(apps, '$[' || pos || '].appid') AS BIGINT) AS appid
    FROM (SELECT json_extract(body, '$.applist.apps') AS apps,
                 unnest(range(CAST(json_array_length(json_extract(body, '$.applist.apps')) AS BIGINT))) AS pos
          FROM api_payloads
          WHERE source = 'app_list' AND body IS NOT NULL AND json_valid(body)
            AND json_type(json_extract(body, '$.applist.apps')) = 'ARRAY')),
pending AS (
    SELECT appid FROM catalogue
    WHERE appid IS NOT NULL AND appid NOT IN (SELECT steam_appid FROM store_details_raw WHERE steam_appid IS NOT NULL))
SELECT appid, CAST((row_number() OVER (ORDER BY appid) - 1) // 100 AS BIGINT) AS batch
FROM pending
