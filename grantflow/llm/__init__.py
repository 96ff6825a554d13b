"""Operators for preparing language-model training data on Spark.

Each module holds one operator: functions from DataFrames to DataFrames, and a
``*_at(spark, data_dir)`` job that applies it to a landed table.
"""
