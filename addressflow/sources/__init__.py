"""Sources and sinks for addresses and results: tables, export files and databases."""
