"""martlet: batch data marts on Spark.

Cleans and checks weekly learning-portal logs, merges them into keyed student
marts, builds a property price mart with its report tables, infers skills and
role eligibility over a knowledge graph held as edge tables, turns the
property registry into triples, and generates repeatable synthetic tables.

Every job is a function from DataFrames to DataFrames; the ``jobs`` package
wraps each one as ``job(spark, data_dir)`` over a folder of Parquet tables.
"""

__version__ = "0.1.0"
