-- Dots that end no sentence are masked first, in two passes because the matches in "А.Б." overlap.
WITH masked AS (
    SELECT news_id, regexp_replace(
        regexp_replace(text, '((?:^|\PL)(?:\p{Lu}|им|ул|г))\.', '\1' || chr(57344), 'g'),
        '((?:^|\PL)(?:\p{Lu}|им|ул|г))\.', '\1' || chr(57344), 'g'
    ) AS text FROM news
), cut AS (
    SELECT news_id, regexp_extract_all(text, '[^.!?\s\v][^.!?\n]*[.!?]*') AS spans FROM masked
)
SELECT news_id, generate_subscripts(spans, 1)::INT - 1 AS sent_no,
    regexp_replace(replace(unnest(spans), chr(57344), '.'), '[\s\v]+$', '') AS sentence
FROM cut
