"""Synthetic table jobs. Sizes follow the given tables, so the generated
volume grows with them: HR departments and positions as many as the portal's
departments and the graph's roles, HR employees as many as the skills table's
employees; registry tables are generated for the given owners and
properties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.plans import synth
from martlet.sources.schemas import OWNER_INFO
from martlet.sources.tables import Tables

SEED = 42


def _hr_sizes(spark: SparkSession, data_dir: str):
    t = Tables(spark, data_dir)
    return (t.departments.count(), t.roles.count(),
            t.employee_skills.select("employee_id").distinct().count())


def synth_hr_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    n_dep, _, _ = _hr_sizes(spark, data_dir)
    return synth.hr_departments(spark, n_dep, SEED)


def synth_hr_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    _, n_pos, _ = _hr_sizes(spark, data_dir)
    return synth.hr_positions(spark, n_pos, SEED)


def synth_hr_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    n_dep, n_pos, n_emp = _hr_sizes(spark, data_dir)
    return synth.hr_employees(spark, n_emp, n_dep, n_pos, SEED)


def synth_salary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return synth.salary_history(synth_hr_employees(spark, data_dir), SEED)


def synth_registry_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    return synth.registry_owners(spark, Tables(spark, data_dir).owners.count(), SEED)


def synth_registry_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    owners = t.owners
    # The registry holds about 15 properties per 4 owners.
    n = max(1, owners.count() * 15 // 4)
    return synth.registry_properties(spark, owners, n, SEED)


def synth_registry_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return synth.registry_price_history(Tables(spark, data_dir).properties, SEED)


def synth_registry_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    props = t.properties
    # About 4 deals per 5 properties, as in the registry.
    n = max(1, props.count() * 4 // 5)
    return synth.registry_deals(spark, props, t.owners, n, SEED)


def owner_share_sums(properties: DataFrame) -> DataFrame:
    """Sum of shares per generated property (a check that they add to one)."""
    return properties.select("property_id", F.aggregate(
        F.from_json("owner_info", OWNER_INFO), F.lit(0.0),
        lambda acc, o: acc + o["share"]).alias("total"))


def synth_notebook_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    return synth.notebook_owners(spark, Tables(spark, data_dir).owners.count(), SEED)


def synth_notebook_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return synth.notebook_objects(spark, t.owners, max(1, t.properties.count()), SEED)


def synth_notebook_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    objects = synth.notebook_objects(spark, t.owners, max(1, t.properties.count()), SEED)
    return synth.notebook_transactions(spark, objects, t.owners,
                                       max(1, t.deals.count()), SEED)


def synth_notebook_price_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    objects = synth.notebook_objects(spark, t.owners, max(1, t.properties.count()), SEED)
    return synth.notebook_price_archive(objects, SEED)
