SELECT DISTINCT news_id, sent_no, kind, sentence
FROM sentence_members JOIN split_sentences USING (news_id, sent_no) JOIN news USING (news_id)
WHERE NOT is_analyzed
