"""Runnable jobs: each takes a SparkSession and the folder of raw inputs.

The folder holds ``movies.parquet``, ``user_rating_history.parquet`` and
``ratings_for_additional_users.parquet``. Every job returns a lazy DataFrame.
"""
