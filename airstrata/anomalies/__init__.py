"""Statistical anomaly detection for plausible values that are outliers in their series or region."""
