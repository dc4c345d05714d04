"""Queries that run each job and operator on the traffic dataset, given ``(spark, data_dir)``.

Each query runs its job end to end in a fresh working directory and returns the job's output.
The dataset is never modified. Most queries have an independent reference implementation in
DuckDB SQL, which the tests compare their results against.
"""
