SELECT term, row_number() OVER (ORDER BY sum(tf) DESC, term)::INT - 1 AS term_index, sum(tf)::BIGINT AS occurrences
FROM article_term_counts GROUP BY term QUALIFY term_index < 262144
