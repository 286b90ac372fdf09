"""larder: multi-tenant inventory lakehouse jobs on PySpark.

Raw broker messages are landed as Bronze, conformed to each tenant's declared
objects as Silver, and published as Gold stock-health tables.  Every step is a
pure ``DataFrame -> DataFrame`` function; the writers in ``larder.sources.lake``
put results under a per-tenant layout.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
