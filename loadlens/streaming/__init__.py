"""Streaming jobs that incrementally update output tables from the input tables.

A job is a function ``(spark, data_dir, out_dir=None, options=StreamOptions()) -> DataFrame``. It
processes all available input and returns its stored result. When rerun with the same ``out_dir``,
it resumes from its checkpoint without losing or duplicating rows.

Readings arrive up to a year late and none may be dropped, so a watermark could never evict state.
The jobs therefore use the state store only for aggregates bounded by their calendar keys. State
that grows with the readings, such as previously seen IDs, is stored in Parquet tables partitioned
by month, and each micro-batch reads only the relevant partitions.
"""
