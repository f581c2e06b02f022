-- Per poll: 100 streams of the most watched game and 25 of each of the next 18.
WITH d AS (
    SELECT DISTINCT id, user_id, user_login, user_name, game_id, game_name, type, title,
           viewer_count, started_at, language, thumbnail_url, tag_ids, is_mature, snapshot_ts
    FROM stream_polls),
g AS (
    SELECT snapshot_ts, game_id, sum(viewer_count) AS viewers
    FROM d WHERE game_id <> 0 GROUP BY snapshot_ts, game_id),
gr AS (
    SELECT *, row_number() OVER (PARTITION BY snapshot_ts ORDER BY viewers DESC, game_id) AS game_rank
    FROM g),
k AS (
    SELECT d.snapshot_ts, gr.game_rank, d.game_id, d.id, d.viewer_count
    FROM d JOIN gr ON d.snapshot_ts = gr.snapshot_ts AND d.game_id = gr.game_id
    WHERE gr.game_rank <= 19),
s AS (
    SELECT *, row_number() OVER (PARTITION BY snapshot_ts, game_id ORDER BY viewer_count DESC, id) AS stream_rank
    FROM k)
SELECT snapshot_ts, CAST(game_rank AS INTEGER) AS game_rank, game_id,
       CAST(stream_rank AS INTEGER) AS stream_rank, id, viewer_count
FROM s
WHERE stream_rank <= CASE WHEN game_rank = 1 THEN 100 ELSE 25 END
