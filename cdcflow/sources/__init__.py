"""Readers and writers for landing files, stored tables, feeds and publications."""
