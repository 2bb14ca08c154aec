"""DataFrame transformations that take their configuration as arguments."""
