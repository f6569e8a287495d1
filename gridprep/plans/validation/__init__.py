"""Jobs that validate delivered files."""
