"""Schema discovery: infer keys, types, entities and aliases from payloads, and propose a schema.

Discovery scans the full input without sampling. The cardinality of keys, shapes and file name
stems grows with the data, so these also stay distributed rather than being collected to the driver.
"""
