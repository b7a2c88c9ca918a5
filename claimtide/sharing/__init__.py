"""Data extracts for consumers outside the billing team."""
