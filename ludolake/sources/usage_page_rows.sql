-- One row per app entry of usage-statistics pages keyed by app id.
WITH b AS (
    SELECT payload_id, body, unnest(json_keys(body)) AS k
    FROM api_payloads
    WHERE source = 'usage_page' AND body IS NOT NULL AND json_valid(body)),
r AS (
    SELECT payload_id, k, json_extract(body, '$."' || k || '"') AS v FROM b)
SELECT payload_id, TRY_CAST(k AS BIGINT) AS app_id, json_extract_string(v, '$.name') AS name,
       json_extract_string(v, '$.developer') AS developer, json_extract_string(v, '$.owners') AS owners,
       CAST(json_extract(v, '$.positive') AS INTEGER) AS positive,
       CAST(json_extract(v, '$.negative') AS INTEGER) AS negative,
       TRY_CAST(json_extract_string(v, '$.price') AS BIGINT) AS price,
       CAST(json_extract(v, '$.ccu') AS INTEGER) AS ccu
FROM r
