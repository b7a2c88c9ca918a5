"""Revenue-cycle and clinical analytics for infusion providers, on PySpark."""

from claimtide.settings import Settings

__all__ = ["Settings"]
