"""Operators that turn a table of documents into training data for language models.

Unless documented otherwise, each operator preserves all input rows and columns and adds its own columns,
overwriting any with the same name. Null text is treated as an empty string, duplicate rows each get a result,
and empty input produces empty output. Nothing outside this package imports it.
"""
