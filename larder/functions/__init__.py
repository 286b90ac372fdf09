"""Column-level helpers: text parsing, keyword matching and path layout."""
