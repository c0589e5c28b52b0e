"""Machine learning models trained on function signatures."""
