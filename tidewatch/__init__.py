"""Event-time analytics for e-commerce clickstreams, access logs, logins and orders on Apache Spark."""

__version__ = "0.1.0"
