"""DataFrame transformations. Operators never read the system clock or modify stored tables."""
