SELECT * FROM score_pending
