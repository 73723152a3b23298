"""Operators for preparing text corpora for language-model training.

Each module holds one operator: functions over DataFrames with their own general
interface, and one job ``(spark, root) -> DataFrame`` that applies it to a whole
table.  Nothing else in the library imports this subpackage.
"""
