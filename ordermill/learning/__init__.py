"""Machine learning models for prediction, forecasting, segmentation and anomaly detection."""
