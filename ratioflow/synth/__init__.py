"""Reproducible synthetic insurance data and fault injection, as Spark jobs.

Every random draw is a hash of (seed, tag, row key), so the same seed gives
the same rows for any partitioning or cluster size, and the work spreads over
all tasks.  The wall clock is never read: a run date ``as_of`` is a parameter.
"""
