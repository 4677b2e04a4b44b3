"""Readers and writers: stored tables, exported CSV folders, result tables."""
