"""End-to-end batch jobs over named input tables.

Each job takes a SparkSession, the folder holding the input tables and,
optionally, an output folder; it writes its tables (results, quarantines,
side outputs) under a fresh run folder and returns the result DataFrame.
"""
