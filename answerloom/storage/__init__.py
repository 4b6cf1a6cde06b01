"""Shared storage: file system access, scratch tables and mutable tables."""
