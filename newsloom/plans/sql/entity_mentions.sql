SELECT news_id, sent_no, pos, entity, kind, n_tokens FROM mentions_by_edition WHERE NOT extended
