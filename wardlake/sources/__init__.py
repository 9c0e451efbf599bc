"""Readers and writers of the hospital tables."""
