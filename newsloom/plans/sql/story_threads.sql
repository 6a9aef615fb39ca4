WITH RECURSIVE pairs AS (
    SELECT DISTINCT news_id, published_at, p.entity AS person, q.entity AS place
    FROM entity_mentions p JOIN entity_mentions q USING (news_id, sent_no) JOIN news USING (news_id)
    WHERE p.kind = 'person' AND q.kind = 'place'
), links AS MATERIALIZED (
    SELECT DISTINCT a.news_id AS one, b.news_id AS other FROM pairs a JOIN pairs b USING (person, place)
    WHERE abs(epoch(a.published_at) - epoch(b.published_at)) <= 72 * 3600
), reached (news_id, origin) AS (
    SELECT news_id, news_id FROM news
    UNION SELECT other, origin FROM reached JOIN links ON one = news_id WHERE origin < other
)
SELECT news_id, min(origin) AS thread_id, count(*) OVER (PARTITION BY min(origin)) AS thread_size
FROM reached GROUP BY news_id
