-- Every stream-poll row without its three presentation columns; copies kept.
SELECT ingest_seq, id, user_id, user_login, user_name, game_id, game_name, title, viewer_count,
       started_at, language, is_mature, snapshot_ts
FROM stream_polls
