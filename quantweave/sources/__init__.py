"""Sources: raw feeds reduced to clean, keyed tables."""
