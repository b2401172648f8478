"""Data I/O: file formats, overwrite protection and incrementally merged tables."""
