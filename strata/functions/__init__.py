"""Column-level helpers: keys, bands, ids and text expressions."""
