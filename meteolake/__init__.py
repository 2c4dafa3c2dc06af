"""meteolake: a PySpark pipeline for daily forecast time series across many places.

Forecasts are fetched per place, kept as raw JSON documents (bronze), flattened into
one row per place and day (silver), checked against the warehouse rules, loaded into
an append-only fact table with insert-if-absent semantics, and reported per place.
Every step is a ``DataFrame -> DataFrame`` function; I/O sits at the edges in
``meteolake.sources`` and whole jobs in ``meteolake.plans`` and ``meteolake.streaming``.
"""

__all__ = ["schemas"]
