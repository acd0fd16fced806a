"""Data sources and sinks: uploads, notifications, table directories and the warehouse."""
