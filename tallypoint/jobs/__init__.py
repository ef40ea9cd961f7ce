"""End-to-end jobs that validate arguments, read input, and compute and write results.

One-off jobs write to a new output directory and fail rather than overwrite existing output.
Recurring jobs keep their tables in a ``TableStore``.
"""
