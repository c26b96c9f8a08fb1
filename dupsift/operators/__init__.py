"""DataFrame operators: text, MinHash, LSH, graph, review, similarity and judgments."""
