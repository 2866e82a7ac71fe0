"""Reusable DataFrame operators that take column names as arguments and require no row key."""
