SELECT * FROM two_nearest_words WHERE query = 'погибла'
