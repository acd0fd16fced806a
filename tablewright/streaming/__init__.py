"""Structured Streaming versions of the batch jobs.

Each function takes a streaming DataFrame and a warehouse and returns the running query. Without a trigger
`interval`, the query processes all available data and stops; with one, such as '1 minute', it keeps running.
"""
