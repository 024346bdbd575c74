"""Table definitions, readers for landed feeds, and the Parquet warehouse that jobs write to."""
