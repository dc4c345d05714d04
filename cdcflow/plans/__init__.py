"""Batch jobs that combine the operators with stored tables.

Every job is safe to rerun after an interruption: each table is updated atomically, and when a job
updates two tables, the second is derived from the first.
"""
