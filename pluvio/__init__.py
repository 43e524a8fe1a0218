"""pluvio: rain-gauge ingestion, rollups and exceedance alerts on Apache Spark.

Layers:

* ``pluvio.functions`` - column expressions (local calendar, rounding, geodesy).
* ``pluvio.sources`` - readers for the stored tables and the landed feed pages.
* ``pluvio.operators`` - ``DataFrame -> DataFrame`` building blocks.
* ``pluvio.plans`` - runnable jobs over a folder of tables or a warehouse.
* ``pluvio.streaming`` - Structured Streaming versions of the maintained tables.
"""

__version__ = "0.1.0"
