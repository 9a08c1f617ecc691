"""larkspur: log, shop and measurement analytics on Spark DataFrames.

Every public function takes DataFrames (or a SparkSession and paths) and
returns DataFrames.  The heavy lifting is declared with the DataFrame and
SQL APIs so that Catalyst can prune columns, push filters into the Parquet
scan and pick join strategies; Python only runs on the driver for tiny
model parameters or inside Arrow-batched pandas functions.

Sub-packages:

* ``functions``  column expressions (address numbers, URL parts, tokens, ...)
* ``sources``    readers and writers (text, CSV, JSON, Parquet, JDBC, LIBSVM, topics)
* ``operators``  reusable table operators (range lookup, ranking, layout, stats, ML)
* ``plans``      the named report jobs built from the operators
* ``streaming``  Structured Streaming versions of the running and windowed reports

``python -m larkspur list`` shows every job; ``python -m larkspur JOB BASE_DIR`` runs one.
"""

__version__ = "0.1.0"
