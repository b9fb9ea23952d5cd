"""Column builders: every function here returns a ``pyspark.sql.Column``.

They compile to native Spark expressions, so they run inside whole-stage code
generation and need no Python on the executors.
"""
