"""DataFrame transformations. They do not read landed files or modify tables."""
