"""Schema definitions, and readers and writers for tables and files."""
