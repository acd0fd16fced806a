"""Load semi-structured JSON uploads into typed Spark tables with schema evolution, and publish them."""

__version__ = "0.1.0"
