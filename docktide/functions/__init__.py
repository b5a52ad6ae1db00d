"""Column expressions for wall-clock timestamps, calendar features, numeric values and error metrics."""
