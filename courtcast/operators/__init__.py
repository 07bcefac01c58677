"""DataFrame transformations. They take no file paths and process all leagues and seasons at once."""
