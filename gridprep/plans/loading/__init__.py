"""Jobs that ingest delivered files into tables."""
