"""Load datasets from files, hub shards, and tables of raw file contents or lines."""
