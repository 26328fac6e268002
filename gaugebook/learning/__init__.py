"""Models fitted to the stored observations and forecasts."""
