"""Domain-agnostic DataFrame operators for keyed series, with no wind-specific logic.

To handle key skew, they avoid sending all rows of a key to one task: each series is partitioned
into blocks by time, position or value, and only one or two summary rows per block are grouped
by key.
"""
