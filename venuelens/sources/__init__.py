"""Data I/O: schema definitions, file formats, persisted tables and scratch storage."""
