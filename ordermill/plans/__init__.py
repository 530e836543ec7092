"""Batch jobs that read sources and write tables and views to a warehouse."""
