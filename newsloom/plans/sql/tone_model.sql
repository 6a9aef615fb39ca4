WITH examples AS (
    SELECT * FROM tone_examples WHERE text IS NOT NULL AND label IS NOT NULL
), counts AS (
    SELECT token, label, count(*) AS n
    FROM (SELECT label, unnest(regexp_extract_all(lower(text), '[\pL\pN]+')) AS token FROM examples) GROUP BY ALL
), priors AS (
    SELECT label, ln((count(*) + 1) / sum(count(*) + 1) OVER ()) AS prior FROM examples GROUP BY label
)
SELECT token, label, coalesce(n, 0) AS occurrences,
    ln((occurrences + 1) / sum(occurrences + 1) OVER (PARTITION BY label)) AS weight, prior
FROM (SELECT * FROM (SELECT DISTINCT token FROM counts), priors) LEFT JOIN counts USING (token, label)
