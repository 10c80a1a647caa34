"""Property registry jobs: ``job(spark, data_dir)`` forms and store-level
refreshes that take their output folder explicitly."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.address import district_name_rule
from martlet.operators.quality import fail_if_any
from martlet.plans import ownership, price_index
from martlet.plans import real_estate as re_
from martlet.plans import synth
from martlet.session import run_folder
from martlet.sources import schemas
from martlet.sources.files import find_raw, read_csv, read_raw, write_csv
from martlet.sources.store import TableStore
from martlet.sources.tables import Tables, conform

log = logging.getLogger(__name__)

REGISTRY_TABLES = ["owners", "properties", "price_history", "deals"]


def refresh_price_mart(spark: SparkSession, deals: DataFrame, properties: DataFrame,
                       store_path: str) -> DataFrame:
    """Rebuild the price mart, check its key, and only then replace the stored mart."""
    store = TableStore(spark, store_path, schemas.PRICE_MART)
    return store.replace(re_.price_mart(deals, properties), check=lambda mart: fail_if_any(
        re_.price_mart_key_violations(mart),
        "price mart key (district, property_type) is null or repeated"))


def _mart(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return refresh_price_mart(spark, t.deals, t.properties, run_folder(spark, "price_mart"))


def export_price_mart_csv(spark: SparkSession, mart: DataFrame, folder: str) -> DataFrame:
    """Write the mart as CSV files with a header and return them read back."""
    write_csv(mart, folder)
    return read_csv(spark, folder, schemas.PRICE_MART, line_breaks=True)


def load_registry(spark: SparkSession, raw_dir: str, store_dir: str,
                  line_breaks: bool = False) -> DataFrame:
    """Replace each stored registry table by its raw file and report the rows
    read per table; a missing file is skipped. Key and reference checks of
    what was loaded run after that and are written beside the tables.

    CSV files whose quoted fields hold line breaks need ``line_breaks``; each
    is then read by one task. A damaged row stops the load."""
    loaded = {}
    for name in REGISTRY_TABLES:
        path = find_raw(spark, raw_dir, name)
        if path is None:
            log.warning("registry file for %s not found under %s; skipped", name, raw_dir)
            continue
        schema = schemas.TABLES[name]
        raw = conform(read_raw(spark, path, schema, line_breaks), schema)
        store = TableStore(spark, os.path.join(store_dir, name), schemas.TABLES[name])
        loaded[name] = store.replace(raw)
    counts = None
    for name, df in loaded.items():
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows")
        counts = part if counts is None else counts.unionByName(part)
    if counts is None:
        return spark.createDataFrame([], "table_name string, rows bigint")
    TableStore(spark, os.path.join(store_dir, "key_check")).replace(re_.registry_key_check(loaded))
    TableStore(spark, os.path.join(store_dir, "reference_check")).replace(
        re_.registry_reference_check(loaded))
    return counts


def generate_registry_files(spark: SparkSession, out_dir: str, n_owners: int,
                            seed: int = 42) -> None:
    """Write a generated registry (owners, properties, price history, deals)
    as CSV files with a header, in the layout ``load_registry`` reads."""
    owners = synth.registry_owners(spark, n_owners, seed)
    props = synth.registry_properties(spark, owners, max(1, n_owners * 15 // 4), seed)
    tables = {
        "owners": owners,
        "properties": props,
        "price_history": synth.registry_price_history(props, seed),
        "deals": synth.registry_deals(spark, props, owners, max(1, n_owners * 3), seed),
    }
    for name, df in tables.items():
        write_csv(df, os.path.join(out_dir, f"{name}.csv"))


def daily_refresh(spark: SparkSession, raw_dir: str, store_dir: str,
                  generate_owners: int | None = None, seed: int = 42,
                  line_breaks: bool = False) -> DataFrame:
    """Reload the registry, check it, rebuild the price mart and write the
    four report tables; returns one row per written table with its size.

    With ``generate_owners`` the raw files are first generated into
    ``raw_dir`` for that many owners instead of being received there. The
    run stops if a raw file is missing, before it replaces anything.
    ``line_breaks`` is as in ``load_registry``.
    """
    if generate_owners:
        generate_registry_files(spark, raw_dir, generate_owners, seed)
    missing = [name for name in REGISTRY_TABLES if find_raw(spark, raw_dir, name) is None]
    if missing:
        raise FileNotFoundError(f"no registry file for {', '.join(missing)} under {raw_dir}")
    load_registry(spark, raw_dir, store_dir, line_breaks)
    stored = {n: TableStore(spark, os.path.join(store_dir, n), schemas.TABLES[n]).read()
              for n in REGISTRY_TABLES}
    mart = refresh_price_mart(spark, stored["deals"], stored["properties"],
                              os.path.join(store_dir, "price_mart"))
    reports = {
        "dearest_segments": re_.dearest_segments(mart),
        "price_trend_by_type": re_.price_trend_by_type(stored["deals"], stored["properties"]),
        "deals_by_type": re_.deals_by_type(mart),
        "district_price_spread": re_.district_price_spread(stored["deals"],
                                                           stored["properties"]),
    }
    out = {"price_mart": mart}
    for name, df in reports.items():
        out[name] = TableStore(spark, os.path.join(store_dir, name)).replace(df)
    for name in ("key_check", "reference_check"):
        out[name] = TableStore(spark, os.path.join(store_dir, name)).read()
    summary = None
    for name, df in out.items():
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("output"), "rows")
        summary = part if summary is None else summary.unionByName(part)
    return summary


def owner_shares_with_quarantine(spark: SparkSession, properties: DataFrame,
                                 quarantine_path: str) -> DataFrame:
    """Owner shares; properties with unreadable owner lists go to quarantine."""
    TableStore(spark, quarantine_path).replace(re_.invalid_owner_lists(properties))
    return re_.owner_shares(properties)


def current_owners_with_rejects(spark: SparkSession, properties: DataFrame, deals: DataFrame,
                                rejects_path: str) -> DataFrame:
    """Today's owners; deals whose seller held nothing are written to ``rejects_path``."""
    owners, rejected = ownership.replay_deals(properties, deals)
    TableStore(spark, rejects_path).replace(rejected)
    return owners


# -------------------------------------------------------------- data-folder jobs

def real_estate_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_registry(spark, data_dir, run_folder(spark, "registry"))


def real_estate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return re_.registry_key_check({n: getattr(t, n) for n in REGISTRY_TABLES})


def real_estate_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return re_.registry_reference_check({n: getattr(t, n) for n in REGISTRY_TABLES})


def owner_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return owner_shares_with_quarantine(
        spark, Tables(spark, data_dir).properties,
        os.path.join(run_folder(spark, "owner_shares"), "owner_info_quarantine"))


def property_district_mart_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    return re_.property_district_mart_rule(Tables(spark, data_dir).properties)


def property_district_name_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    return re_.property_district_name_rule(Tables(spark, data_dir).properties)


def priced_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return re_.priced_deals(t.deals, t.properties)


def quarterly_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return re_.quarterly_price_change(priced_deals(spark, data_dir))


def latest_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return re_.latest_price_change(quarterly_price_change(spark, data_dir))


def real_estate_price_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mart(spark, data_dir)


def dearest_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return re_.dearest_segments(_mart(spark, data_dir))


def price_trend_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return re_.price_trend_by_type(t.deals, t.properties)


def deals_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return re_.deals_by_type(_mart(spark, data_dir))


def district_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return re_.district_price_spread(t.deals, t.properties)


def district_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return re_.district_coverage(t.deals, t.properties)


def current_property_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return re_.current_property_price(Tables(spark, data_dir).price_history)


def price_step_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return re_.price_step_changes(Tables(spark, data_dir).price_history)


def deal_seller_ownership_check(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return re_.deal_seller_ownership_check(t.deals, t.properties)


def owner_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return re_.owner_portfolio(t.owners, t.properties, t.deals)


def property_latest_deal(spark: SparkSession, data_dir: str) -> DataFrame:
    return re_.property_latest_deal(Tables(spark, data_dir).deals)


def price_mart_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_price_mart_csv(spark, _mart(spark, data_dir),
                                 os.path.join(run_folder(spark, "price_mart_csv"), "csv"))


def approx_median_price_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return re_.approx_median_price_by_district(t.deals, t.properties)


def random_deal_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return re_.random_deal_sample(Tables(spark, data_dir).deals)


def real_estate_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_refresh(spark, data_dir, run_folder(spark, "daily_refresh"))


def owner_deal_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    return re_.owner_deal_turnover(Tables(spark, data_dir).deals)


def price_history_vs_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return re_.price_history_vs_deals(t.deals, t.price_history)


def district_price_spread_name_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return re_.district_price_spread(t.deals, t.properties, rule=district_name_rule, also_unknown=("",))


def object_owner_links(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return re_.object_owner_links(t.objects, t.owners)


def registry_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return re_.registry_reconciliation(t.properties, t.objects)


def current_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return current_owners_with_rejects(spark, t.properties, t.deals,
                                       os.path.join(run_folder(spark, "current_owners"), "rejected_deals"))


def owner_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ownership.owner_groups(t.owners, t.properties, t.deals)


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_index.repeat_sales_index(Tables(spark, data_dir).deals)
