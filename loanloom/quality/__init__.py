"""Data quality checks for records and values that the load and build would silently drop, duplicate or ignore."""
