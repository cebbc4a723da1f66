"""DataFrame transformations used by the report, and their shared skew-safe building blocks."""
