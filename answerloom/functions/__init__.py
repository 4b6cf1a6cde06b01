"""Row-level column expressions that take and return a ``Column``."""
