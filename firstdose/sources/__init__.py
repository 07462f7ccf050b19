"""Data I/O: declared schemas, codebooks, stored tables and the shared working directory."""
