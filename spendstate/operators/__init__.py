"""DataFrame-to-DataFrame transformations of the lifetime-value jobs."""
