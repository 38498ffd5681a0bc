"""Data quality checks for raw exports and curated tables."""
