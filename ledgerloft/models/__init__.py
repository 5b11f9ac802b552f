"""Train, save, score and inspect the price and spend models."""
