"""Loading delimited files and daily deliveries into stored tables."""
