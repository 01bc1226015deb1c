"""Readers for extracts and writers for exports, reports and published tables."""
