"""Readers for the bank's tables and change stream, and the sinks."""
