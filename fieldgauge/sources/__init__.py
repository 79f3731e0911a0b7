"""Data sources and sinks: tables, CSV files and result stores."""
