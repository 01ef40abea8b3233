"""I/O for input tables, text files, scratch storage and incrementally updated tables."""
