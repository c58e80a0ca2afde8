"""Payment models for fraud scoring, anomaly detection, customer segmentation and forecasting."""
