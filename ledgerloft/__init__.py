"""Customer features, a feature store, rental price models and text corpus preparation on Apache Spark."""

__version__ = "0.2.0"
