"""End-to-end jobs over a folder of input tables, one function per report.

Every job takes ``(spark, tables_dir)``, reads the tables it needs with their
declared schemas and returns a DataFrame. Streaming jobs run to completion on
the shared folder (``spark.checkpoint.dir``) and return what they wrote.
"""
