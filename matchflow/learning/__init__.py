"""Training, selecting and comparing models that predict the outcome of a match."""
