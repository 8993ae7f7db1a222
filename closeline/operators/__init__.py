"""DataFrame → DataFrame operators for each stage of the price pipeline."""
