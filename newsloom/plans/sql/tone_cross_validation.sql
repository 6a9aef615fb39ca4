WITH examples AS (
    SELECT *, ((example_id % 5 + 5) % 5)::INT AS fold FROM tone_examples WHERE text IS NOT NULL AND label IS NOT NULL
), occurrences AS (
    SELECT example_id, fold, label, unnest(regexp_extract_all(lower(text), '[\pL\pN]+')) AS token FROM examples
), priors AS (
    SELECT held AS fold, label AS candidate, ln((count(*) + 1) / sum(count(*) + 1) OVER (PARTITION BY held)) AS prior
    FROM examples JOIN range(5) folds(held) ON held != examples.fold GROUP BY held, label
), counts AS (
    SELECT held AS fold, label AS candidate, token, count(*) AS n
    FROM occurrences JOIN range(5) folds(held) ON held != occurrences.fold GROUP BY held, label, token
), weights AS (
    SELECT fold, candidate, token,
        ln((coalesce(n, 0) + 1) / sum(coalesce(n, 0) + 1) OVER (PARTITION BY fold, candidate)) AS weight
    FROM (SELECT DISTINCT fold, token FROM counts) JOIN priors USING (fold) LEFT JOIN counts USING (fold, candidate, token)
), evidence AS (
    SELECT example_id, candidate, sum(weight) AS weight FROM occurrences JOIN weights USING (fold, token) GROUP BY ALL
), odds AS (
    SELECT example_id, fold, label, candidate, prior + coalesce(weight, 0) AS total,
        exp(total - max(total) OVER (PARTITION BY example_id)) AS odd
    FROM examples JOIN priors USING (fold) LEFT JOIN evidence USING (example_id, candidate)
), predictions AS (
    SELECT example_id, fold, label, first(candidate ORDER BY round(score, 6) DESC, candidate) AS predicted
    FROM (SELECT *, odd / sum(odd) OVER (PARTITION BY example_id) AS score FROM odds) GROUP BY ALL
)
SELECT fold, label, predicted, count(*) AS examples FROM predictions GROUP BY ALL
