"""Seeded, distributed generation of dirty customer feeds for tests and load runs.

All randomness comes from keyed md5 draws (``draw(tag, key)``), so every row
depends only on its own key: output does not change with partitioning, task
retries or cluster size, and generation runs entirely on executors.
"""
