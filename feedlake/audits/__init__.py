"""Data quality checks that detect and locate problems in feeds, loads and stored tables."""
