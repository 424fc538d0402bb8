"""Reusable ``DataFrame -> DataFrame`` transformations. Event time is always the timestamp column ``ts``."""
