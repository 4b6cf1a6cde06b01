"""Inference backends: models loaded on the executors and HTTP completion endpoints."""
