"""Machine learning models for identifying records and columns that fixed rules do not cover."""
