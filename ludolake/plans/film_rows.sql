-- Films: one row per id (earliest fetch, then smallest index), named first two genres,
-- action/adventure flags and the first day of the release month.
WITH f AS (
    SELECT * FROM films_raw
    WHERE release_date IS NOT NULL AND length(release_date) > 0
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, "index") = 1),
t AS (
    SELECT id, title, TRY_CAST(genre_ids AS INTEGER[]) AS ids,
           CAST(date_trunc('month', TRY_CAST(release_date AS DATE)) AS DATE) AS release_date,
           CASE WHEN isnan(vote_average) THEN NULL ELSE vote_average END AS vote_average,
           vote_count, popularity
    FROM f),
n AS (
    SELECT t.id, t.title, CAST(t.ids[1] AS INTEGER) AS genre_1, CAST(t.ids[2] AS INTEGER) AS genre_2,
           g1.name AS genre_name1, g2.name AS genre_name2, t.release_date, t.vote_average,
           t.vote_count, t.popularity
    FROM t
    LEFT JOIN film_genres g1 ON g1.id = t.ids[1]
    LEFT JOIN film_genres g2 ON g2.id = t.ids[2]),
x AS (
    SELECT *,
           coalesce(genre_name1 = 'Action', false) OR coalesce(genre_name2 = 'Action', false) AS has_action,
           coalesce(genre_name1 = 'Adventure', false) OR coalesce(genre_name2 = 'Adventure', false) AS has_adventure
    FROM n)
SELECT id, title, genre_1, genre_2, genre_name1, genre_name2,
       CASE WHEN genre_name1 IS NULL THEN NULL
            WHEN genre_name2 IS NULL THEN genre_name1
            ELSE genre_name1 || ',' || genre_name2 END AS genre_accumulated,
       release_date, strftime(release_date, '%Y') AS release_year, vote_average, vote_count, popularity,
       has_action AND NOT has_adventure AS action,
       has_adventure AND NOT has_action AS adventure,
       has_action AND has_adventure AS action_and_adventure
FROM x
