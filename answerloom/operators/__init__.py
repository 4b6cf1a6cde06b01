"""Table operators: each takes and returns a ``DataFrame``, so they chain with ``DataFrame.transform``."""
