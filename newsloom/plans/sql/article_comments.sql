SELECT fetch_id, counter_text, CASE
    WHEN counter_text = 'Комментировать' THEN 0
    WHEN regexp_full_match(rest, ' *[+-]?\d+ *') THEN try_cast(rest AS INT)
END AS comment_count
FROM (SELECT *, replace(replace(counter_text, 'Комментарии (', ''), ')', '') AS rest FROM article_fields)
