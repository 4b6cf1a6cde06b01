"""Sinks for results: the four file formats and the output folder that stores experiments by name."""
