WITH originals AS (
    SELECT * FROM entity_sentence_tone JOIN split_sentences USING (news_id, sent_no)
    QUALIFY row_number() OVER (PARTITION BY kind, entity, sentence ORDER BY news_id, sent_no) = 1
)
SELECT kind, entity, side,
    row_number() OVER (PARTITION BY kind, entity, side ORDER BY round(score, 6) DESC, news_id, sent_no)::INT AS rank,
    news_id, sent_no, sentence, score
FROM (SELECT *, unnest(['positive', 'negative']) AS side, unnest([positive, negative]) AS score FROM originals)
QUALIFY rank <= 3
