"""Jobs that read, query, convert and publish whole packages."""
