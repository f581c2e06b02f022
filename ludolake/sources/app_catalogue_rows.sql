-- One catalogue row per element of applist.apps in every parsable app-list body.
WITH b AS (
    SELECT payload_id, json_extract(body, '$.applist.apps') AS apps
    FROM api_payloads
    WHERE source = 'app_list' AND body IS NOT NULL AND json_valid(body)),
e AS (
    SELECT payload_id, apps, unnest(range(CAST(json_array_length(apps) AS BIGINT))) AS pos
    FROM b WHERE json_type(apps) = 'ARRAY')
SELECT payload_id, CAST(pos AS INTEGER) AS position,
       CAST(json_extract(apps, '$[' || pos || '].appid') AS BIGINT) AS appid,
       json_extract_string(apps, '$[' || pos || '].name') AS name
FROM e
