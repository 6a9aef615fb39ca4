WITH named AS (
    SELECT *, count(*) OVER (PARTITION BY kind, entity) AS of_entity
    FROM (SELECT DISTINCT news_id, sent_no, kind, entity FROM entity_mentions)
)
SELECT p.entity AS person, q.entity AS place, count(*) AS n_sentences, count(DISTINCT news_id) AS articles,
    count(*) * (SELECT count(DISTINCT (news_id, sent_no)) FROM named) / (p.of_entity * q.of_entity) AS lift,
    max(published_at) AS last_published
FROM named p JOIN named q USING (news_id, sent_no) JOIN news USING (news_id)
WHERE p.kind = 'person' AND q.kind = 'place'
GROUP BY p.entity, q.entity, p.of_entity, q.of_entity
