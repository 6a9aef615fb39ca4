WITH cut AS (
    SELECT regexp_extract_all(string_agg(text, '' ORDER BY news_id), '[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+') AS lines FROM news
)
SELECT generate_subscripts(lines, 1) - 1 AS line_no, rtrim(unnest(lines), chr(13) || chr(10)) AS text FROM cut
