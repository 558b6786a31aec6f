"""tidemark: event analytics, late-data handling and daily data-quality checks on Spark.

The library is a set of plain ``DataFrame -> DataFrame`` functions (``operators``), readers and
writers with explicit schemas (``sources``, ``sinks``), column helpers (``functions``), complete
jobs over the shop's feeds (``plans``) and their Structured Streaming forms (``streaming``).
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]


def _ship_functions_by_value() -> None:
    """Let Python workers run this package's functions even where it is not installed.

    Functions handed to ``mapInPandas`` / ``applyInPandas`` are normally pickled by
    reference, which needs the package importable on every executor.  Registering the package
    with cloudpickle ships its code inside the task instead.  Installing the package on the
    executors (a wheel in the cluster image) remains the faster option for large jobs.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_functions_by_value()
