"""End-to-end batch jobs that read a feed or stored tables and write tables."""
