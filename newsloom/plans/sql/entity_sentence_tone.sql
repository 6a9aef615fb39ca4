SELECT news_id, sent_no, kind, entity, published_at, arg_min(label, rank) AS label,
    coalesce(max(score) FILTER (label = 'positive'), 0) AS positive,
    coalesce(max(score) FILTER (label = 'negative'), 0) AS negative
FROM entity_mentions JOIN split_sentences USING (news_id, sent_no) JOIN news USING (news_id)
LEFT JOIN text_tone ON text_tone.text = sentence
GROUP BY ALL
