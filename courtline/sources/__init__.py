"""Readers for the raw feeds: one Parquet file or a directory of them."""

from courtline.sources.feeds import (
    FeedPaths,
    Feeds,
    read_sources,
    scan_boxscore_feeds,
    scan_parquet_dir,
    scan_parquet_file,
)

__all__ = [
    "FeedPaths", "Feeds", "read_sources", "scan_boxscore_feeds", "scan_parquet_dir",
    "scan_parquet_file",
]
