"""Structured Streaming jobs that incrementally maintain basket, support and alert tables."""
