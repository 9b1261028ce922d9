"""Readers for the landed tables and writers for all persisted job outputs."""
