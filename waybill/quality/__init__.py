"""Data quality: freshness, schema and business checks, anomaly detection, and the pre-publish quality gate."""
