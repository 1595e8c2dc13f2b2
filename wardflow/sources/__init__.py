"""Data sources and sinks: raw extracts, incoming files, scratch storage and the warehouse."""
