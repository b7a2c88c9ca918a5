"""Revenue integrity checks for late, duplicate, incorrect or missing billing and for balance discrepancies."""
