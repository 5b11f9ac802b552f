"""Append-only customer feature store: publishing, serving and monitoring."""
