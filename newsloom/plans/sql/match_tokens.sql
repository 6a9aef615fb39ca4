SELECT news_id, sent_no, tokens, stems FROM split_sentences JOIN stemmed_texts ON sentence = text
