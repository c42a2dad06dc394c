"""DataFrame transformations that define each layer. None of them modifies a table."""
