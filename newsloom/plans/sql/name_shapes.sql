WITH classed AS (
    SELECT *, regexp_full_match(token, '[А-ЯЁ][а-яё]+') AS word, regexp_full_match(token, '[А-ЯЁ]') AS initial
    FROM (
        SELECT news_id, sent_no, generate_subscripts(tokens, 1)::INT - 1 AS pos, unnest(tokens) AS token, unnest(stems) AS stem
        FROM match_tokens
    )
), ahead AS (
    SELECT *, lead(word, 1, false) OVER w AS word1, lead(word, 2, false) OVER w AS word2,
        lead(word, 3, false) OVER w AS word3, lead(initial, 1, false) OVER w AS initial1,
        lead(initial, 2, false) OVER w AS initial2, lead(stem) OVER w AS stem1,
        [token, lead(token) OVER w, lead(token, 2) OVER w] AS written
    FROM classed WINDOW w AS (PARTITION BY news_id, sent_no ORDER BY pos)
), candidates AS (
    SELECT *, 3 AS n_tokens, 1 AS rule_no FROM ahead
    WHERE (initial AND initial1 AND word2) OR (word AND initial1 AND initial2 AND NOT word3)
    UNION ALL SELECT *, 2 + word2::INT, 2 FROM ahead WHERE word AND word1 AND regexp_matches(stem1, '(ович|евич|овн|евн)$')
    UNION ALL SELECT *, 2, 3 FROM ahead
    WHERE word AND word1 AND stem IN (SELECT match_key FROM gazetteer_keys WHERE kind = 'given_name')
), spans AS (
    SELECT news_id, sent_no, pos, n_tokens, ['initials', 'patronymic', 'given'][min(rule_no)] AS rule,
        array_to_string(written[1:n_tokens], ' ') AS name
    FROM candidates GROUP BY news_id, sent_no, pos, n_tokens, written
), covers AS (
    SELECT news_id, sent_no, pos, n_tokens, false AS listed FROM spans
    UNION ALL SELECT news_id, sent_no, pos, n_tokens, true FROM entity_mentions
)
SELECT * FROM spans s WHERE NOT EXISTS (
    SELECT 1 FROM covers c
    WHERE c.news_id = s.news_id AND c.sent_no = s.sent_no AND c.pos <= s.pos AND c.pos + c.n_tokens >= s.pos + s.n_tokens
        AND (listed OR c.n_tokens > s.n_tokens)
)
