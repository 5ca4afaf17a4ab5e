"""Data quality: rejected records, rejection reasons, and anomalies in the cleaned data."""
