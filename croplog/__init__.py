"""Crop cultivation records on Spark.

Reports, lookups, validated loads and batch change jobs over plant varieties, plants, field cells, photos, care visits,
soil samples, weather readings and harvests. Everything is expressed with the DataFrame and Spark SQL APIs so that
Catalyst plans it and executors run it; nothing passes whole through the driver.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
