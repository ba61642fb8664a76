"""Data quality checks for records that loads silently skip, duplicate or leave stale."""
