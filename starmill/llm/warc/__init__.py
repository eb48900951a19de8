"""Web archive support: WARC files and a two-level index for random access to individual captures."""
