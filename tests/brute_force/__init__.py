"""Brute-force reference implementations of every exact query, in pure Python and independent of the library.

Each function has the same name and module name as the query it verifies.
"""
