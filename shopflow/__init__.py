"""shopflow: e-commerce click, ad, change-capture, order and telemetry analytics on Spark.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so the same code serves batch and Structured Streaming inputs.
I/O lives at the edges in :mod:`shopflow.sources`; named jobs that read the raw
tables live in :mod:`shopflow.plans` and :mod:`shopflow.streaming`.
"""

__version__ = "0.1.0"
