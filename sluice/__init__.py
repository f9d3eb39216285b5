"""sluice: Spark-native jobs that take messy tables and streams to checked results.

Subpackages:

- ``functions``: column-level helpers (parsing, rounding, exact quantiles, JSON splitting).
- ``sources``: table readers, file sinks, the keyed fetch loop and snapshot storage.
- ``operators``: ``DataFrame -> DataFrame`` building blocks (cleaning, profiling, joins,
  validation, statistics, machine learning).
- ``plans``: whole jobs bound to named input tables, each a function of
  ``(spark, tables_dir)`` that returns a DataFrame.
- ``streaming``: Structured Streaming jobs: log counters, visits, the sales report and tables
  with one current row per key.
"""

__version__ = "0.1.0"


def _ship_code_with_tasks() -> None:
    """Send this package's functions to executors by value when they run Python code.

    Executors then need only PySpark, pandas and PyArrow, not an installed copy of this
    package; where it is installed, nothing changes.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_with_tasks()
