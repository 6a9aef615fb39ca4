SELECT page_id,
    arg_min(text, n) FILTER (tag = 'h1') AS title,
    coalesce(string_agg(text, chr(10) ORDER BY n) FILTER (tag = 'p'), '') AS text,
    count(*) FILTER (tag = 'p')::INT AS n_paragraphs
FROM pages LEFT JOIN page_elements ON source = 'other' AND page = page_id
GROUP BY page_id
