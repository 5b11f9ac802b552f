"""Purchase ingestion and customer feature engineering."""
