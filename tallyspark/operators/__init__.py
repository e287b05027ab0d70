"""DataFrame → DataFrame transforms, grouped by the data they work on."""
