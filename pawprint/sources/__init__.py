"""Readers for landed pages, listing records, stored tables and report files."""
