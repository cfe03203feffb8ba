"""Jobs that combine sources, operators and sinks.

Each job takes a Spark session and the market data directory and returns its result. Jobs that write
tables also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
