"""Data sources and sinks: CSV directories, database tables, topics and file-based tables."""
