-- Rows of the most recent poll.
SELECT ingest_seq, id, user_name, game_name, viewer_count, snapshot_ts
FROM stream_polls
WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM stream_polls)
