"""DataFrame transformations that process all studies at once and write no job output."""
