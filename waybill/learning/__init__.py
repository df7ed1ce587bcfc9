"""Machine learning features and models for late deliveries, transit time and journey anomalies."""
