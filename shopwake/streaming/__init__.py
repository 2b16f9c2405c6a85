"""Structured Streaming jobs.

Each job is a :class:`~shopwake.streaming.job.StreamJob` that can run continuously or process available data and stop.
Entry points with the signature ``(spark, data_dir)`` process all available input in a data folder and return the
job's output table. ``sql/`` defines the expected final contents of each table.
"""
