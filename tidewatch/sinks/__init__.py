"""Output sinks: Parquet tables with idempotent writes, and the console."""
