"""Skew-tolerant joins, counts and windows that give exact results and keep partitions balanced."""
