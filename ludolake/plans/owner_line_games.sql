-- Owner lines split on double quotes; unparsable lines out; first row per app id, then per title.
WITH p AS (
    SELECT ingest_seq, string_split(title, '"') AS parts FROM owner_lines_raw),
q AS (
    SELECT ingest_seq, len(parts) AS n, trim(replace(parts[1], ',', '')) AS title,
           replace(parts[2], ',', '') AS owners, trim(replace(parts[3], ',', '')) AS app_id
    FROM p),
ok AS (
    SELECT ingest_seq, title, CAST(owners AS DOUBLE) AS owners_estimation_gameachievements,
           CAST(app_id AS BIGINT) AS steam_app_id
    FROM q
    WHERE n >= 3 AND regexp_full_match(owners, '[0-9]+') AND regexp_full_match(app_id, '[0-9]+')),
by_id AS (
    SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY steam_app_id ORDER BY ingest_seq) = 1),
by_title AS (
    SELECT * FROM by_id QUALIFY row_number() OVER (PARTITION BY title ORDER BY ingest_seq) = 1)
SELECT title, owners_estimation_gameachievements, steam_app_id FROM by_title
