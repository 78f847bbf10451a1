"""Structured Streaming jobs: first-arrival order routing, the customer dimension, the arrival profile."""
