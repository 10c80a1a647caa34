import os
import tempfile
from datetime import date

import pytest
from conftest import assert_same_rows, spark_rows
from pyspark.sql import functions as F
from martlet.jobs import real_estate as jobs


ADDRESSES = [
    ("г. Горячий Ключ, ул. Мира", "Горячий Ключ", "Горячий Ключ", "Горячий Ключ"),
    ("ст. Луга, ул. Мира", "Другой", "Другой", "Луга"),
    ("клх Кырен, ул. Мира", "Кырен", "Другой", "Кырен"),
    ("с. Новая деревня, ул. Мира", "Новая деревня", "Другой", "Новая"),
    ("п. Мирный (Якут.), ул. Мира", "Мирный (Якут.)", "Мирный (Якут.)", "Мирный"),
    ("г.Тверь, ул. Мира", None, None, "Тверь"),
    (None, "Другой", "Другой", "Другой"),
    ("пгт Мирный, ул. Мира", "Другой", "Другой", "Другой"),
    ("  г. Тверь, ул. Мира", "Другой", "Другой", "Другой"),
]


@pytest.fixture
def five_deals(spark):
    props = spark.createDataFrame(
        [(1, "г. Артем, ул. Мира", "Дом", 50.0), (2, "п. Артем, ул. Мира", "Дом", 0.0),
         (3, "ст. Луга, ул. Мира", "Дом", 40.0), (4, "г.Тверь, ул. Мира", "Дом", 10.0)],
        "property_id bigint, address string, property_type string, area double")
    deals = spark.createDataFrame(
        [(1, date(2023, 1, 15), 1, 5000000), (2, date(2023, 10, 1), 1, 6000000),
         (3, date(2024, 2, 1), 2, 1000000), (4, date(2023, 1, 20), 3, 4000000),
         (5, date(2023, 1, 25), 4, 1000000), (5, date(2023, 1, 25), 4, 1000000)],
        "transaction_id bigint, date date, property_id bigint, price bigint")
    return deals, props


def test_group_percentiles_match_interpolation(spark):
    import numpy as np

    values = [(g, float(v)) for g in ("a", "b", "c") for v in
              ([3, 1, 2, 10, 7] if g == "a" else [5] if g == "b" else [4, 4, 9, 1])]
    values.append(("c", None))
    df = spark.createDataFrame(values, "g string, x double")
    from martlet.operators.stats import group_percentiles

    got = {r[0]: r[1:] for r in group_percentiles(df, ["g"], "x", [0.25, 0.5, 0.75]).collect()}
    for g in ("a", "b", "c"):
        xs = [v for k, v in values if k == g and v is not None]
        want = np.percentile(xs, [25, 50, 75])
        assert np.allclose(got[g], want)


def test_sample_is_repeatable_and_whole(spark, sf_dir):
    a = spark_rows(jobs.random_deal_sample(spark, sf_dir))
    b = spark_rows(jobs.random_deal_sample(spark, sf_dir))
    assert sorted(a) == sorted(b)
    ids = [r[0] for r in a]
    assert len(ids) == len(set(ids)) == min(1000, len(ids))


def test_csv_export_round_trip(spark, sf_dir):
    mart = jobs.real_estate_price_mart(spark, sf_dir)
    folder = os.path.join(tempfile.mkdtemp(prefix="martlet-csv-"), "out")
    back = jobs.export_price_mart_csv(spark, mart, folder)
    assert_same_rows(spark_rows(back), spark_rows(mart))
    broken = mart.withColumn("district", F.concat("district", F.lit("\nNorth")))
    back = jobs.export_price_mart_csv(spark, broken, folder + "-lines")
    assert_same_rows(spark_rows(back), spark_rows(broken))


def test_csv_round_trip_keeps_text(spark):
    from martlet.sources.files import read_csv, write_csv

    rows = [("a, b", 'say "hi"', " pad "), ("z", None, "x\ny"), (None, "q", ",")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    folder = os.path.join(tempfile.mkdtemp(prefix="martlet-csv-"), "out")
    write_csv(df, folder)
    back = read_csv(spark, folder, df.schema, line_breaks=True)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_daily_refresh_from_generated_files(spark):
    root = tempfile.mkdtemp(prefix="martlet-refresh-")
    out = jobs.daily_refresh(spark, os.path.join(root, "raw"), os.path.join(root, "store"),
                             generate_owners=50)
    sizes = dict(spark_rows(out))
    assert set(sizes) == {"price_mart", "dearest_segments", "price_trend_by_type",
                          "deals_by_type", "district_price_spread", "key_check",
                          "reference_check"}
    assert sizes["price_mart"] > 0 and sizes["key_check"] == 0 and sizes["reference_check"] == 0
