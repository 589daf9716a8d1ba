"""Trip data sources: stored tables, gzipped archive files and the message broker."""
