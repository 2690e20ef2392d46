"""Readers and writers: named tables, text files, reports and durable tables."""
