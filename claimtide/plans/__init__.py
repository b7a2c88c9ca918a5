"""Scheduled builds that publish the warehouse layer by layer and run its data tests."""
