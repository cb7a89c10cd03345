"""Ready-to-run jobs.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame; ``data_dir`` holds the
tables defined in :mod:`wardlight.sources.tables`. Jobs that write results take an ``output`` folder.
If it is omitted, they write to a scratch folder that exists for the lifetime of the Spark application.
"""
