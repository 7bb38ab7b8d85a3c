"""Readers and writers for workbooks, archived feeds, CSV exports and stored tables."""
