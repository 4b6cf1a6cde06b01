"""Structured Streaming jobs.

Each job takes a streaming DataFrame and returns a writer for :func:`answerloom.streaming.runner.start`. None
uses a watermark, so late rows are never dropped and state is never evicted. State therefore grows with the
number of distinct keys, which is why keys are kept small and stored in RocksDB rather than on the heap.
"""
