SELECT *, false AS is_analyzed FROM extract_stream
