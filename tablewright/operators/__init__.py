"""DataFrame transformations shared by batch and streaming jobs. None of them modifies a table."""
