-- The words of each article and of each corpus line, in order, with the stop words flagged.
WITH cut AS (
    SELECT unit, id, CASE
        WHEN text = '' THEN ['']
        WHEN regexp_matches(text, '[^\s\v]') THEN string_split(rtrim(regexp_replace(lower(text), '[\s\v]', ' ', 'g'), ' '), ' ')
    END AS words
    FROM (SELECT 'article' AS unit, news_id AS id, text FROM news UNION ALL SELECT 'line', line_no, text FROM corpus_lines)
)
SELECT *, word IN (SELECT lower(s.word) FROM stop_words s WHERE s.word IS NOT NULL) AS is_stop
FROM (SELECT unit, id, generate_subscripts(words, 1) AS n, unnest(words) AS word FROM cut)
