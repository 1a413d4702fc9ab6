"""squall: storm-event catalogs, raster time series and forecast verification on Spark.

The package is a set of ``DataFrame -> DataFrame`` operators and Column builders
(``squall.operators``, ``squall.functions``), readers and writers
(``squall.sources``), end-to-end jobs over a folder of tables
(``squall.plans``) and incremental jobs (``squall.streaming``).
"""

__all__ = ["schemas", "session"]
