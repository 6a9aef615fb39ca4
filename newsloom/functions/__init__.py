"""Column expressions: markup, article fields, sentences, tokens, inflection and vectors."""
