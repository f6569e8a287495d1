"""Jobs that validate and profile stored resources."""
