-- Status of each non-null app-detail response, keeping the id of each failure.
WITH b AS (
    SELECT payload_id, body, json_valid(body) AS ok
    FROM api_payloads WHERE source = 'app_details' AND body IS NOT NULL),
k AS (
    SELECT payload_id, CASE WHEN ok THEN body END AS body,
           CASE WHEN ok AND json_type(body) = 'OBJECT' THEN json_keys(body)[1] END AS key
    FROM b),
v AS (
    SELECT payload_id, key, json_extract(body, '$."' || key || '"') AS r FROM k)
SELECT payload_id, TRY_CAST(key AS BIGINT) AS app_id,
       CASE WHEN coalesce(CAST(json_extract(r, '$.success') AS BOOLEAN), false)
                 AND coalesce(length(json_extract_string(r, '$.data.name')) > 0, false)
            THEN 'success' ELSE 'failed' END AS status,
       json_extract_string(r, '$.data.name') AS name
FROM v
