"""Reading landed feeds and writing lake tables."""
