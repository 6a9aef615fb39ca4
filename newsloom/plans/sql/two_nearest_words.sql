-- The two nearest words of every word, by brute force.
WITH words AS (
    SELECT word, vector::DOUBLE[] AS direction, sqrt(list_dot_product(direction, direction)) AS length FROM imported_vectors
), compared AS (
    SELECT a.word AS query, b.word,
        if(a.length * b.length = 0, 0, list_dot_product(a.direction, b.direction) / (a.length * b.length)) AS similarity
    FROM words a JOIN words b ON a.word != b.word
)
SELECT query, row_number() OVER (PARTITION BY query ORDER BY round(similarity, 6) DESC, word)::INT AS rank, word, similarity
FROM compared QUALIFY rank <= 2
