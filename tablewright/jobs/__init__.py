"""Jobs that modify a warehouse. Each job step is a single atomic commit."""
