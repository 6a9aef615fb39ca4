SELECT sentence_id, label, score FROM mention_sentences JOIN text_tone ON text = coalesce(sentence, '')
