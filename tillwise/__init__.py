"""tillwise: point-of-sale operations analytics on Spark.

Turns till exports into a star schema, demand estimates, weekly purchase orders
and staff rosters for one cafe or a whole chain. Every operator is a
DataFrame -> DataFrame function; jobs in :mod:`tillwise.plans` read the source
tables from a folder and write their marts beside the session's warehouse.
"""

__all__ = ["config", "functions", "sources", "operators", "plans", "streaming"]
