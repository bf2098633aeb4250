"""martflow: real-time e-commerce analytics on Spark.

The package turns a raw behaviour log and the row-level change feeds of a shop
database into clean event streams, rule-routed facts and dimension tables, wide
order and payment rows, ten-second summaries and the daily dashboard answers.

Layout:

* ``sources``   reading tables, text records, file-backed topics and JDBC.
* ``functions`` column expressions shared by the operators (time, words, ratios).
* ``operators`` DataFrame -> DataFrame building blocks, batch and streaming alike.
* ``plans``     complete jobs of the form ``job(spark, data_dir) -> DataFrame``.
* ``streaming`` continuous versions of the jobs with checkpoints and sinks.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
