"""Models trained on the tables: anomaly detection, clustering and forecasting."""
