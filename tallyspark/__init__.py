"""tallyspark: sales, payments, clickstream, log and metric analytics on Spark.

Every transform takes and returns DataFrames and stays inside Spark's built-in
expressions, so Catalyst can push filters, prune columns and plan shuffles.
Sources and sinks sit at the edges (``tallyspark.sources`` and
``tallyspark.sinks``); named report jobs over a folder of tables live in
``tallyspark.plans``; long-running jobs live in ``tallyspark.streaming``.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
