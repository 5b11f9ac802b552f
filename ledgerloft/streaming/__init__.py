"""The loading, feature and scoring jobs as restartable Structured Streaming queries."""
