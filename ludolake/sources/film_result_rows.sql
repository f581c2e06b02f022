-- One row per film of every landed top-rated result page.
WITH b AS (
    SELECT payload_id, CAST(json_extract(body, '$.page') AS INTEGER) AS page,
           json_extract(body, '$.results') AS results
    FROM api_payloads
    WHERE source = 'film_page' AND body IS NOT NULL AND json_valid(body)),
e AS (
    SELECT payload_id, page, results, unnest(range(CAST(json_array_length(results) AS BIGINT))) AS pos
    FROM b WHERE json_type(results) = 'ARRAY'),
r AS (
    SELECT payload_id, page, pos, json_extract(results, '$[' || pos || ']') AS f FROM e)
SELECT payload_id, page, CAST(pos AS INTEGER) AS position, CAST(json_extract(f, '$.id') AS BIGINT) AS id,
       json_extract_string(f, '$.title') AS title, json_extract_string(f, '$.release_date') AS release_date,
       CAST(json_extract(f, '$.vote_average') AS DOUBLE) AS vote_average,
       CAST(json_extract(f, '$.vote_count') AS BIGINT) AS vote_count,
       CAST(json_extract(f, '$.popularity') AS DOUBLE) AS popularity,
       CAST(json_extract(f, '$.genre_ids') AS INTEGER[]) AS genre_ids
FROM r
