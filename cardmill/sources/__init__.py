"""Readers and writers for all data formats used by the jobs."""
