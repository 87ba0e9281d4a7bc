"""Business tables and reports built on the stored typed tables."""
