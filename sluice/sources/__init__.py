"""Readers and validators for the raw inputs of feed ingestion."""
