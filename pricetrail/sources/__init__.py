"""Data sources and sinks: page stores, tables, exports and databases."""
