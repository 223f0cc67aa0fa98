"""Readers for input tables, file directories and their JSON and CSV content."""
