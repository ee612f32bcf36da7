"""Build, load, validate and query a retail star schema with Apache Spark.

A *job* is a function that takes ``(spark, location)``, reads the tables at ``location`` and returns a
DataFrame. Jobs that write data take an optional ``output`` and never modify their input tables.
"""

__version__ = "0.1.0"
