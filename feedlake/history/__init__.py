"""Account and customer change history, built from the stored tables and the daily extracts."""
