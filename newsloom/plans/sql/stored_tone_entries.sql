SELECT * FROM (
    SELECT sentence_id, news_id, kind, sentence, unnest(tonality, recursive := true) FROM mention_sentences WHERE is_analyzed
) WHERE label IS NOT NULL AND score IS NOT NULL
