"""Structured Streaming jobs that incrementally update warehouse tables.

Arbitrarily late data must be accepted, so watermarks cannot be used and a state store would grow
unbounded. The jobs keep their state in date-partitioned tables instead, and each micro-batch touches only
the dates it contains. Each job takes a stream and a warehouse, processes all available data and returns
the stored result. Subsequent calls resume from the job's checkpoint.
"""
