"""Structured Streaming support for the operators: watermarks, buffered state, restarts and end-of-input handling."""
