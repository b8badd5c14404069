"""PySpark jobs for a subscription business's contact lists and service usage analytics.

Every job takes ``(spark, source, ...)`` and returns a DataFrame. See ``dialbook.jobs`` for the full list.
"""
