"""I/O for input tables, CSV price files, output folders and tables that support upserts."""
