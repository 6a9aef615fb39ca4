SELECT news_id, sent_no, pos, n_tokens, kind, entity, if(bool_or(extended), 'added', 'removed') AS change
FROM mentions_by_edition GROUP BY ALL HAVING count(*) = 1
