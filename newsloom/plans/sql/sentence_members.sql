-- The distinct persons, listed or not, and places of each sentence.
SELECT news_id, sent_no, kind, entity FROM entity_mentions
UNION SELECT news_id, sent_no, 'person', name FROM name_shapes
