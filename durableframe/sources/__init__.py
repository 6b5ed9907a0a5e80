"""Readers and writers of the raw tables."""
