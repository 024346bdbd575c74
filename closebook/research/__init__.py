"""Research analytics built on the adjusted bars and feature snapshots.

Windows are partitioned by instrument, so partition size is bounded by the trading calendar. A date's cross-section is
unbounded, so cross-instrument computations always use an aggregation or :mod:`closebook.operators.ordering`.
"""
