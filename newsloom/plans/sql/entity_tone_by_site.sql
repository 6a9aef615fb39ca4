WITH sites AS (
    SELECT kind, entity, regexp_extract(url, '://([^/]*)', 1) AS host,
        count(*) AS n_sentences, avg(positive - negative) AS balance
    FROM entity_sentence_tone JOIN news USING (news_id) GROUP BY ALL
)
SELECT *, balance - (
    SELECT sum(o.balance * o.n_sentences) / sum(o.n_sentences) FROM sites o
    WHERE o.kind = s.kind AND o.entity = s.entity AND o.host != s.host
) AS slant
FROM sites s
