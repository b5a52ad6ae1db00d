"""DataFrame transformations, from cleaning trips to evaluating forecasts."""
