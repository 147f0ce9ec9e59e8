"""Software-contribution analytics on Spark: from raw API responses to team KPIs.

Every job is a function of ``(spark, source)`` that returns a DataFrame; ``forgelens.jobs`` lists
them and ``python -m forgelens`` runs them.
"""

__version__ = "0.1.0"
