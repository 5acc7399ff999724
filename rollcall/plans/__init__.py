"""Named queries: each takes a SparkSession and an input table folder and returns a DataFrame.

Queries that write data also accept an ``output`` folder, which defaults to a new folder under
``spark.checkpoint.dir``.

Queries that can be expressed in SQL have a DuckDB reference implementation, ``<NAME>_SQL``, next
to them. It favors readability over scalability. The tests compare the two results.
"""
