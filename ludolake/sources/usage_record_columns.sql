-- Usage statistics as the fixed 19-column record plus ingest_seq.
SELECT appid, name, developer, publisher, score_rank, positive, negative, userscore, owners,
       average_forever, average_2weeks, median_forever, median_2weeks, price, initialprice,
       discount, languages, genre, ccu, ingest_seq
FROM usage_stats_raw
