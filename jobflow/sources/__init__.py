"""Data sources and sinks: table schemas, the versioned store, feeds and the live database."""
