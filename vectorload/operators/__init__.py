"""DataFrame-to-DataFrame transformations that do not write or send data."""
