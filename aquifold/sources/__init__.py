"""Readers for input tables and raw files, and writers for job outputs."""
