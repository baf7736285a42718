"""Data sources and sinks: raw extracts, persisted tables and the shared scratch folder."""
