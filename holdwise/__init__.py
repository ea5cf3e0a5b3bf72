"""holdwise: Spark jobs for monthly customer-by-product holding panels.

Sub-packages: ``sources`` (readers and writers), ``functions`` (column
expressions), ``operators`` (DataFrame operators), ``plans`` (jobs taking
``(spark, data_dir)``) and ``streaming`` (Structured Streaming jobs).
"""
