"""DataFrame transformations that work with arbitrary key and payload columns."""
