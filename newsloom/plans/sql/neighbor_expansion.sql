WITH RECURSIVE steps AS MATERIALIZED (
    SELECT query AS origin, word AS target FROM two_nearest_words
), reached (query, word, hops) AS (
    SELECT word, word, 0 FROM imported_vectors WHERE word != '' AND word IN (SELECT lower(trim(surname, ' ')) FROM persons)
    UNION SELECT query, target, hops + 1 FROM reached JOIN steps ON origin = word WHERE hops < 3
)
SELECT query, word, min(hops) AS hops FROM reached GROUP BY ALL
