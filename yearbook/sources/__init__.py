"""Readers for API portals, saved responses, CSV files and workbooks, plus source definition validation."""
