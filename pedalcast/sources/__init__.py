"""Readers and writers for CSV deliveries, tables and small result files."""
