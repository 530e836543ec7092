"""Shared column expressions for timestamps, exact decimal arithmetic and CSV parsing."""
