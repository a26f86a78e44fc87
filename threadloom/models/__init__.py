"""Models trained on the archive: predictions, topics and community embeddings."""
