"""Sales and margin analytics on Spark: from dealers' weekly sheets to reports and models."""

__version__ = "0.1.0"
