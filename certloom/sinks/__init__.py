"""Data sinks: output folders, named files, scratch storage and remote services."""
