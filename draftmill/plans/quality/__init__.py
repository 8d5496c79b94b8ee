"""Data quality checks for pages, landed files, staged loads and models."""
