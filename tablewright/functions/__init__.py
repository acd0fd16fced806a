"""Scalar building blocks. Each takes and returns `Column`s and uses built-in functions only."""
