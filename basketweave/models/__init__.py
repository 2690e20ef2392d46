"""Models trained on baskets: recommendations, offer response, trip types and item embeddings."""
