"""Structured Streaming jobs: incremental QC, upserts and running summaries.

Progress lives in each query's checkpoint folder, so a stopped job resumes
where it left off; sinks are either Spark's exactly-once file sink or the
idempotent upsert table in :mod:`cohortkit.streaming.upsert`.
"""
