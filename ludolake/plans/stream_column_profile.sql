-- Type, row count, nulls and empty strings of every stream-poll column.
SELECT 'id' AS column_name, 'bigint' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE id IS NULL) AS nulls, CAST(0 AS BIGINT) AS empty
FROM stream_polls
UNION ALL
SELECT 'user_id' AS column_name, 'bigint' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE user_id IS NULL) AS nulls, CAST(0 AS BIGINT) AS empty
FROM stream_polls
UNION ALL
SELECT 'user_login' AS column_name, 'string' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE user_login IS NULL) AS nulls, CAST(count(*) FILTER (WHERE user_login = '') AS BIGINT) AS empty
FROM stream_polls
UNION ALL
SELECT 'user_name' AS column_name, 'string' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE user_name IS NULL) AS nulls, CAST(count(*) FILTER (WHERE user_name = '') AS BIGINT) AS empty
FROM stream_polls
UNION ALL
SELECT 'game_id' AS column_name, 'bigint' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE game_id IS NULL) AS nulls, CAST(0 AS BIGINT) AS empty
FROM stream_polls
UNION ALL
SELECT 'game_name' AS column_name, 'string' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE game_name IS NULL) AS nulls, CAST(count(*) FILTER (WHERE game_name = '') AS BIGINT) AS empty
FROM stream_polls
UNION ALL
SELECT 'type' AS column_name, 'string' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE type IS NULL) AS nulls, CAST(count(*) FILTER (WHERE type = '') AS BIGINT) AS empty
FROM stream_polls
UNION ALL
SELECT 'title' AS column_name, 'string' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE title IS NULL) AS nulls, CAST(count(*) FILTER (WHERE title = '') AS BIGINT) AS empty
FROM stream_polls
UNION ALL
SELECT 'viewer_count' AS column_name, 'bigint' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE viewer_count IS NULL) AS nulls, CAST(0 AS BIGINT) AS empty
FROM stream_polls
UNION ALL
SELECT 'started_at' AS column_name, 'timestamp' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE started_at IS NULL) AS nulls, CAST(0 AS BIGINT) AS empty
FROM stream_polls
UNION ALL
SELECT 'language' AS column_name, 'string' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE language IS NULL) AS nulls, CAST(count(*) FILTER (WHERE language = '') AS BIGINT) AS empty
FROM stream_polls
UNION ALL
SELECT 'thumbnail_url' AS column_name, 'string' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE thumbnail_url IS NULL) AS nulls, CAST(count(*) FILTER (WHERE thumbnail_url = '') AS BIGINT) AS empty
FROM stream_polls
UNION ALL
SELECT 'tag_ids' AS column_name, 'string' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE tag_ids IS NULL) AS nulls, CAST(count(*) FILTER (WHERE tag_ids = '') AS BIGINT) AS empty
FROM stream_polls
UNION ALL
SELECT 'is_mature' AS column_name, 'boolean' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE is_mature IS NULL) AS nulls, CAST(0 AS BIGINT) AS empty
FROM stream_polls
UNION ALL
SELECT 'snapshot_ts' AS column_name, 'timestamp' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE snapshot_ts IS NULL) AS nulls, CAST(0 AS BIGINT) AS empty
FROM stream_polls
UNION ALL
SELECT 'ingest_seq' AS column_name, 'bigint' AS data_type, count(*) AS rows,
       count(*) FILTER (WHERE ingest_seq IS NULL) AS nulls, CAST(0 AS BIGINT) AS empty
FROM stream_polls
