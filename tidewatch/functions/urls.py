"""Extract page paths from request URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, when

# File extensions of static assets, matched case-insensitively (ASCII only).
STATIC_ASSET_EXTENSIONS = ("css", "js", "png", "jpg", "ico")


def extract_page_path(url: Column | str) -> Column:
    """Strip the query string from a URL. Return null for static assets and empty paths."""
    path = substring_index(url, "?", 1)
    is_asset = path.rlike(rf"(?i)\.(?:{'|'.join(STATIC_ASSET_EXTENSIONS)})\z")
    return when((path != "") & ~is_asset, path)
