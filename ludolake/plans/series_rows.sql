-- Series: as films, titled by name and dated by first air date; the only flag is exactly one
-- of the two genre names being 'Action & Adventure'.
WITH f AS (
    SELECT * FROM shows_raw
    WHERE first_air_date IS NOT NULL AND length(first_air_date) > 0
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, "index") = 1),
t AS (
    SELECT id, name AS title, TRY_CAST(genre_ids AS INTEGER[]) AS ids,
           CAST(date_trunc('month', TRY_CAST(first_air_date AS DATE)) AS DATE) AS release_date,
           CASE WHEN isnan(vote_average) THEN NULL ELSE vote_average END AS vote_average,
           vote_count, popularity
    FROM f),
n AS (
    SELECT t.id, t.title, CAST(t.ids[1] AS INTEGER) AS genre_1, CAST(t.ids[2] AS INTEGER) AS genre_2,
           g1.name AS genre_name1, g2.name AS genre_name2, t.release_date, t.vote_average,
           t.vote_count, t.popularity
    FROM t
    LEFT JOIN show_genres g1 ON g1.id = t.ids[1]
    LEFT JOIN show_genres g2 ON g2.id = t.ids[2])
SELECT id, title, genre_1, genre_2, genre_name1, genre_name2,
       CASE WHEN genre_name1 IS NULL THEN NULL
            WHEN genre_name2 IS NULL THEN genre_name1
            ELSE genre_name1 || ',' || genre_name2 END AS genre_accumulated,
       release_date, strftime(release_date, '%Y') AS release_year, vote_average, vote_count, popularity,
       coalesce(genre_name1 = 'Action & Adventure', false) <> coalesce(genre_name2 = 'Action & Adventure', false)
           AS action_and_adventure
FROM n
