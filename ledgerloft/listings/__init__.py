"""Rental listings pipeline, from source files to the price model's training set."""
