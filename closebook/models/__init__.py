"""Models fitted on the bars and features: forecasts, styles, anomaly scores and undisclosed corporate actions."""
