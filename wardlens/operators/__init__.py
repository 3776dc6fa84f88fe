"""DataFrame-to-DataFrame transformations. Reading and writing paths is left to the caller."""
