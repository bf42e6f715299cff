"""Readers for input tables, downloaded files and job output tables."""
