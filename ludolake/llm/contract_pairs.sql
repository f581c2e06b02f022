-- Byte-level BPE: contract each word's leftmost pair of the smallest rank until no pair merges.
-- start (word, pos, token): the words' bytes as tokens; merges (l, r, merged, undercut); vocabulary (token, bytes in hex).
-- Words have fewer than 64 bytes: place is the word's number and, in the last 6 bits, the position in it.
-- best holds the merged token (its rank), the position of the pair's left token and that of its right one, so its minimum is the pair to contract.
WITH RECURSIVE steps(place, token, done) AS (
    SELECT (word << 6) | pos, token, false FROM start
    UNION ALL
    SELECT place, CASE WHEN place & 63 = (best >> 6) & 63 THEN best >> 12 ELSE token END, best IS NULL
    FROM (SELECT place, token FROM steps WHERE NOT done) AS s
    LEFT JOIN (
        SELECT place >> 6 AS word, min((merged << 12) | ((place & 63) << 6) | (after & 63)) AS best
        FROM (
            SELECT place, token, lead(token) OVER (ORDER BY place) AS following, lead(place) OVER (ORDER BY place) AS after
            FROM steps WHERE NOT done
        ) AS pair
        JOIN merges ON token = l AND following = r
        WHERE after & 63 > 0  -- else the next word begins there
        GROUP BY place >> 6
    ) AS pairs ON place >> 6 = word
    WHERE best IS NULL OR place & 63 <> best & 63
)
SELECT word, len(found) AS n, array_to_string(list_transform(found, lambda t: t.token), ',') AS ids,
       unhex(array_to_string(list_transform(found, lambda t: t.hex), '')) AS decoded
FROM (
    SELECT place >> 6 AS word, list({token: token, hex: hex} ORDER BY place) AS found
    FROM steps JOIN vocabulary USING (token) WHERE done GROUP BY place >> 6
)
