"""Batch jobs and reports.

Each module defines DataFrame transformations, followed by entry points with the signature
``(spark, data_dir)`` that apply them to a data folder. ``sql/`` contains the equivalent plain SQL queries.
"""
