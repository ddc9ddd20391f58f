"""Data I/O: input schemas, the landing zone, file validation and published tables."""
