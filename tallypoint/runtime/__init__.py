"""Spark runtime utilities shared by all jobs: size limits, checkpoints and Arrow tasks."""
