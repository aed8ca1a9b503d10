"""Tables maintained incrementally from the status feed.

Each table tracks the latest (highest-precedence) message per flight and commits that state atomically with its
results. Messages that do not supersede the stored one are ignored. Updates are therefore idempotent and
order-independent, and an interrupted batch can safely be retried.
"""
