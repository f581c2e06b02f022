-- As contract_pairs.sql, for long words: one step contracts every pair of the smallest rank that does not overlap one before it.
-- Where the merged token could be part of a token of smaller rank (undercut), which must then go first, only the leftmost pair.
WITH RECURSIVE steps(word, step, pos, token) AS (
    SELECT word, 0, pos, token FROM start
    UNION ALL
    SELECT word, step + 1, pos, CASE WHEN taken THEN best ELSE token END
    FROM (
        SELECT *, lag(taken, 1, false) OVER (PARTITION BY word ORDER BY pos) AS gone
        FROM (
            SELECT *, coalesce(merged = best AND (place - coalesce(other, 0)) % 2 = 1 AND (NOT undercut OR place = leftmost), false) AS taken
            FROM (
                SELECT *, max(CASE WHEN merged IS DISTINCT FROM best THEN place END) OVER (PARTITION BY word ORDER BY pos) AS other,
                       min(CASE WHEN merged = best THEN place END) OVER (PARTITION BY word) AS leftmost
                FROM (
                    SELECT *, min(merged) OVER (PARTITION BY word) AS best, row_number() OVER (PARTITION BY word ORDER BY pos) AS place
                    FROM (SELECT *, lead(token) OVER (PARTITION BY word ORDER BY pos) AS following FROM steps) AS pair
                    LEFT JOIN merges ON token = l AND following = r
                )
                WHERE best IS NOT NULL
            )
        )
    )
    WHERE NOT gone
)
SELECT word, count(*) AS n, string_agg(token::VARCHAR, ',' ORDER BY pos) AS ids, unhex(string_agg(hex, '' ORDER BY pos)) AS decoded
FROM steps JOIN (SELECT word, max(step) AS step FROM steps GROUP BY word) AS last USING (word, step) JOIN vocabulary USING (token)
GROUP BY word
