"""Score requests, fixtures and historical matches with a saved model."""
