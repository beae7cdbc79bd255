"""Preparation of training text for language models, as Spark jobs.

Every operator takes DataFrames and returns DataFrames; ``jobs`` holds thin
functions of ``(spark, table_folder)`` that apply them to whole tables.
"""
