"""DataFrame transformations, independent of table names and credentials."""
