"""Column-level helpers and business rules, all built from Spark built-ins."""
