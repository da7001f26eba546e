"""Incremental processing of the arriving claim feed.

The feed lands as files in a landing folder. Structured Streaming tracks which
files were processed in a checkpoint, so a stopped job resumes where it left
off; every sink is either Spark's exactly-once file sink or an idempotent
per-batch write, so a replayed micro-batch never double counts.
"""
