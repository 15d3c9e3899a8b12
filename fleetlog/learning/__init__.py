"""Log models for severity, volume forecasting, host clustering, templates and hourly anomalies."""
