"""File sources: typed CSV ingest, registry reload with a missing file."""

import os
import tempfile
from datetime import date

import pytest
from conftest import spark_rows
from pyspark.sql import functions as F

from martlet.jobs import logs as log_jobs
from martlet.jobs import real_estate as registry_jobs
from martlet.sources import schemas
from martlet.sources.files import write_csv
from martlet.sources.tables import Tables, conform


def test_typed_csv_ingest_matches_parquet(spark, small_dir):
    logs = Tables(spark, small_dir).user_logs
    folder = tempfile.mkdtemp(prefix="martlet-csv-logs-")
    write_csv(logs, os.path.join(folder, "raw"))
    out = log_jobs.ingest_user_logs(spark, os.path.join(folder, "raw"),
                                    os.path.join(folder, "store"), fmt="csv")
    direct = log_jobs.ingest_user_logs(spark, os.path.join(small_dir, "user_logs.parquet"),
                                       os.path.join(folder, "store2"))
    cols = [c for c in out.columns if not c.endswith("_avg")]
    assert sorted(spark_rows(out.select(*cols)), key=str) == \
        sorted(spark_rows(direct.select(*cols)), key=str)


def test_typed_csv_ingest_fails_on_a_value_of_the_wrong_type(spark):
    folder = tempfile.mkdtemp(prefix="martlet-csv-bad-")
    raw = os.path.join(folder, "raw.csv")
    with open(raw, "w", encoding="utf-8") as f:
        # A made-up log line whose week is not a number.
        f.write("courseid,userid,num_week\n1,2,week three\n")
    with pytest.raises(Exception):
        log_jobs.ingest_user_logs(spark, raw, os.path.join(folder, "store"),
                                  fmt="csv").collect()


def test_registry_reload_skips_a_missing_file(spark, small_dir):
    raw = tempfile.mkdtemp(prefix="martlet-raw-")
    t = Tables(spark, small_dir)
    for name in ("owners", "properties", "deals"):
        write_csv(getattr(t, name), os.path.join(raw, f"{name}.csv"))
    store = os.path.join(tempfile.mkdtemp(prefix="martlet-store-"), "registry")
    counts = dict(spark_rows(registry_jobs.load_registry(spark, raw, store)))
    assert set(counts) == {"owners", "properties", "deals"}
    assert counts["deals"] == t.deals.count()
    reloaded = spark.read.parquet(os.path.join(store, "properties"))
    assert reloaded.filter(F.col("owner_info").isNotNull()).count() == \
        t.properties.filter(F.col("owner_info").isNotNull()).count()


def test_registry_files_with_line_breaks_load_whole_or_not_at_all(spark, small_dir):
    root = tempfile.mkdtemp(prefix="martlet-breaks-")
    # Made-up addresses of two lines.
    owners = Tables(spark, small_dir).owners.limit(5).withColumn("address", F.lit("1 Main St\nFlat 2"))
    write_csv(owners, root + "/raw/owners.csv")
    with pytest.raises(Exception, match="(?i)malformed"):
        registry_jobs.load_registry(spark, root + "/raw", root + "/store")
    counts = registry_jobs.load_registry(spark, root + "/raw", root + "/store2", line_breaks=True)
    assert spark_rows(counts) == [("owners", 5)]
    assert {r.address for r in spark.read.parquet(root + "/store2/owners").collect()} == {"1 Main St\nFlat 2"}


def test_registry_checks_cover_the_files_that_are_there(spark):
    root = tempfile.mkdtemp(prefix="martlet-part-")
    spark.createDataFrame([(1, "x")], "owner_id bigint, full_name string").selectExpr(
        "owner_id", "full_name", "1L AS passport_series", "1L AS passport_number", "'' AS passport_issued_by",
        "'' AS address", "'' AS phone", "'' AS email").write.parquet(root + "/raw/owners.parquet")
    spark.createDataFrame(
        [(1, date(2024, 1, 1), 1, 9, 1, 5, "n"), (1, date(2024, 1, 2), 1, 1, 1, 5, "n")],
        "transaction_id bigint, date date, property_id bigint, seller_id bigint, buyer_id bigint, "
        "price bigint, notary string").write.parquet(root + "/raw/deals.parquet")
    registry_jobs.load_registry(spark, root + "/raw", root + "/store")
    assert spark_rows(spark.read.parquet(root + "/store/key_check")) == [("deals", 1, 2)]
    assert spark_rows(spark.read.parquet(root + "/store/reference_check")) == [("deals.seller_id", 1, 9)]
    with pytest.raises(FileNotFoundError, match="properties, price_history"):
        registry_jobs.daily_refresh(spark, root + "/raw", root + "/store")


def test_a_missing_column_is_an_error(spark):
    with pytest.raises(ValueError, match="column date is missing"):
        conform(spark.range(1).withColumnRenamed("id", "transaction_id"), schemas.TABLES["deals"])
