"""General-purpose DataFrame operators that remain distributed regardless of data skew."""
