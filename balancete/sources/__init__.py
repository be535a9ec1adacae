"""Data sources and sinks: web pages, archives, delimited files, tables and databases."""
