"""Structured Streaming jobs: intake, running intake aggregates, incremental staging and landing loads.

Every stream checkpoints its progress, so a restart resumes where it stopped.
Sinks are `foreachBatch` writers that overwrite a partition named after the
micro-batch, which makes a replayed micro-batch idempotent.
"""
