"""Denial management: trends, rates, causes and appeals."""
