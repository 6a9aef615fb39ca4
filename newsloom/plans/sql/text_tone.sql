-- The ranked label scores of every distinct sentence, stored or split from an article.
WITH texts AS (
    SELECT coalesce(sentence, '') AS text FROM mention_sentences UNION SELECT sentence FROM split_sentences
), evidence AS (
    SELECT text, label, sum(weight) AS weight
    FROM (SELECT text, unnest(regexp_extract_all(lower(text), '[\pL\pN]+')) AS token FROM texts)
    JOIN tone_model USING (token) GROUP BY ALL
), odds AS (
    SELECT text, label, prior + coalesce(weight, 0) AS total, exp(total - max(total) OVER (PARTITION BY text)) AS odd
    FROM (SELECT * FROM texts, (SELECT DISTINCT label, prior FROM tone_model)) LEFT JOIN evidence USING (text, label)
), shares AS (
    SELECT text, label, odd / sum(odd) OVER (PARTITION BY text) AS share FROM odds
)
SELECT text, label, if(share < 1e-300, 0, share) AS score,
    row_number() OVER (PARTITION BY text ORDER BY round(share, 6) DESC, label)::INT AS rank
FROM shares
