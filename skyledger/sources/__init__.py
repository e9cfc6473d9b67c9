"""Data sources and sinks: table directories, the store and the weather API."""
