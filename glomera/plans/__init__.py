"""Job entry points. Each takes ``(spark, source)`` and returns a DataFrame.

``source`` identifies the raw extracts; see :mod:`glomera.sources.extracts`. Jobs that write tables also take
an ``output`` folder, which defaults to a new folder under ``spark.checkpoint.dir``.
"""
