"""Batch jobs that write tables and reports.

Each job takes a SparkSession, a data directory and an optional output directory. It validates its inputs up front,
overwrites its previous outputs and returns its main table.
"""
