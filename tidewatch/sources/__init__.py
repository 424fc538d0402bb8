"""Input sources: feed definitions, raw line formats, files and message topics."""
