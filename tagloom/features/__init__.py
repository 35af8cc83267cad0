"""Feature extraction from cleaned text: TF-IDF, embeddings, document types and SVD projections."""
