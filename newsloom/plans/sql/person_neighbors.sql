SELECT person_id, rank, query, word, similarity
FROM persons JOIN two_nearest_words ON query = lower(trim(surname, ' ')) WHERE query != ''
