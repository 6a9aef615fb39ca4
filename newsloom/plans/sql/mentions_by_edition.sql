-- The mentions under the gazetteer alone, and under the gazetteer extended by its additions.
WITH spans AS (
    SELECT news_id, sent_no, n_tokens, unnest(range(len(stems)))::INT AS pos,
        unnest([array_to_string(stems[start + 1:start + n_tokens], ' ') FOR start IN range(len(stems))]) AS match_key
    FROM match_tokens, (SELECT DISTINCT n_tokens FROM dictionary_rows)
), matches AS (
    SELECT DISTINCT unnest([true, is_addition]) AS extended, news_id, sent_no, pos, entity, kind, n_tokens
    FROM spans JOIN dictionary_rows USING (match_key, n_tokens) WHERE kind != 'given_name'
)
SELECT * FROM matches m WHERE NOT EXISTS (
    SELECT 1 FROM matches o
    WHERE o.extended = m.extended AND o.news_id = m.news_id AND o.sent_no = m.sent_no
        AND o.pos <= m.pos AND o.pos + o.n_tokens >= m.pos + m.n_tokens
        AND (o.n_tokens > m.n_tokens OR (o.kind = 'place' AND m.kind = 'person'))
)
