"""Operators for preparing text, page and embedding corpora for model training.

Every operator works on a DataFrame and returns one; each module also has a
job ``job(spark, data_dir)`` that applies it to a whole table.
"""
