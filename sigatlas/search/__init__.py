"""Search for functions by argument and return type."""
