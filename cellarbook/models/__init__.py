"""Models trained on trading desk data: prices, confirmations, demand, segments, anomalies and log templates."""
