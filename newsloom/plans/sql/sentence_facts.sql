SELECT news_id, sent_no, person, place,
    CASE WHEN person IS NULL THEN 'place_only' WHEN place IS NULL THEN 'person_only' ELSE 'both' END AS shape
FROM (SELECT news_id, sent_no, entity AS person FROM sentence_members WHERE kind = 'person')
FULL JOIN (SELECT news_id, sent_no, entity AS place FROM sentence_members WHERE kind = 'place') USING (news_id, sent_no)
