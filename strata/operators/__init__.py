"""DataFrame-to-DataFrame operators of both lanes."""
