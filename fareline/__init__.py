"""fareline: city trip analytics as Spark DataFrame plans.

Sub-packages:

* ``sources``   – readers for the raw trip, weather, zone and point-of-interest feeds, and sinks.
* ``functions`` – column expressions (time classes, weather rules, geodesy, money ratios).
* ``operators`` – DataFrame-to-DataFrame operators (cleaning, demand, outliers, statistics,
  spatial joins, features, models).
* ``plans``     – named jobs that read a folder of feed tables and return a result DataFrame.
* ``streaming`` – the same cleaning and enrichment run incrementally over arriving files.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
