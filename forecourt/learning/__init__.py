"""Machine learning models trained on the dealer's historical data."""
