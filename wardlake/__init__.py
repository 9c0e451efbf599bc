"""wardlake: hospital-operations analytics on Apache Spark.

Reports, data-quality scans, validated bulk changes and change-data jobs over
a teaching hospital's operational tables, written with the DataFrame API so
that Catalyst plans them and the work scales with the cluster.
"""

__version__ = "0.1.0"
