"""Named jobs: each takes ``(spark, data_dir)`` – a folder holding the feed tables as
``<table>.parquet`` – and returns its result as a DataFrame.

Most modules also carry reference SQL (``*_SQL`` constants) that states the same result over
the raw tables for a second engine; the tests compare both.
"""
