"""Web server access log analytics."""
