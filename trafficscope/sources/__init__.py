"""Readers for the stored tables and live streams."""
