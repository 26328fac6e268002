"""I/O for input files, stored tables, scratch storage and the weather service."""
