"""Readers for input tables and CSV files, and writers for reports and submissions."""
