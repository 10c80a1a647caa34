"""Every job as ``job(spark, data_dir)`` over a folder of ``<table>.parquet`` files."""
