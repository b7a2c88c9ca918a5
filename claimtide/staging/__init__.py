"""Cleaned, typed and deduplicated views of the source tables, read by all downstream jobs."""

from claimtide.staging.staged import Staged

__all__ = ["Staged"]
