"""Readers and writers for input tables, logger text, result files and incrementally updated tables."""
