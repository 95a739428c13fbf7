"""Reusable table operators that know nothing about basketball.

They take column names as arguments: ordered dictionary encoding, tiered
and substring lookups, latest-row-per-key, skew-safe top-n per group, key
checks and column profiling.
"""
