"""Market data business rules as DataFrame transformations. They write no tables and work on any date range."""
