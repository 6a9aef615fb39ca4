SELECT news_id, sent_no, sentence, bool_or(kind = 'person') AS has_person, bool_or(kind = 'place') AS has_place
FROM entity_mentions JOIN split_sentences USING (news_id, sent_no) GROUP BY ALL
