SELECT sentence_id, rank, label, score FROM mention_sentences JOIN text_tone ON text = coalesce(sentence, '')
WHERE NOT is_analyzed AND rank <= 4
