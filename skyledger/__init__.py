"""Load, clean, model and analyse hourly weather observations with Spark."""

__version__ = "0.1.0"
