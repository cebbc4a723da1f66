"""Multi-tenant campaign and link reporting on Apache Spark.

The packages are layered in this order:

* ``functions``: column expressions, such as whether a participant has paid.
* ``operators``: DataFrame transformations that make up the daily report.
* ``sources``: Parquet, CSV and JDBC readers and writers.
* ``analytics`` and ``models``: analyses and predictions beyond the daily report.
* ``plans`` and ``streaming``: batch and streaming jobs that write tables.
* ``queries``: all of the above, exposed as functions that take a Spark session and a dataset directory.
"""

__version__ = "0.1.0"
