"""Complete jobs built from the operators, one function per use case.

Each job takes ``(spark, base_dir)`` plus keyword parameters, reads the
tables it needs from ``base_dir`` and returns a DataFrame.
"""
