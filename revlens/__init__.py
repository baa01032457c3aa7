"""Business-review analytics on Spark: harbingers of closure, friend groups, keyed tables.

Jobs live in :mod:`revlens.plans` (batch) and :mod:`revlens.streaming`; they are built from
the DataFrame operators in :mod:`revlens.operators`, the column expressions in
:mod:`revlens.functions` and the readers and writers in :mod:`revlens.sources`.
"""
