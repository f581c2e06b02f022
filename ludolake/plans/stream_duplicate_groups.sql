-- Groups of two or more stream-poll rows equal on every column but ingest_seq.
SELECT min(ingest_seq) AS first_ingest_seq, id, snapshot_ts, game_name, viewer_count,
       count(*) AS copies
FROM stream_polls
GROUP BY id, user_id, user_login, user_name, game_id, game_name, type, title, viewer_count,
         started_at, language, thumbnail_url, tag_ids, is_mature, snapshot_ts
HAVING count(*) > 1
