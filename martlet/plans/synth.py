"""Repeatable synthetic HR and property-registry tables.

Every table is a Spark job over ``spark.range`` or over existing tables, and
every random value is a hash of ``(seed, field, key)`` (``functions.draws``),
so the output depends only on the seed, the sizes and ``as_of``, never on
partitioning or retries. Text comes from small word lists of this module.

Picks of existing rows (an owner for a property, a property for a deal) go
through a dense 0-based index of the picked table built with
``global_row_index`` and an equi-join on that index, so ids need not be
contiguous and nothing is gathered on the driver.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions import draws as D
from martlet.operators.ranking import global_row_index
from martlet.sources.schemas import OWNER_INFO

DEFAULT_AS_OF = date(2025, 12, 31)

# Word lists for generated text (invented names, places and words).
CITIES = ["Северск", "Озерный", "Заречье", "Каменка", "Луговой", "Березовка",
          "Сосновка", "Ясная Поляна", "Горный", "Приморск"]
DEPARTMENT_WORDS = ["Отдел продаж", "Отдел закупок", "Бухгалтерия", "Отдел кадров",
                    "Склад", "Служба качества", "Отдел разработки", "Юридический отдел"]
POSITION_WORDS = ["Инженер", "Аналитик", "Менеджер", "Специалист", "Консультант",
                  "Техник", "Оператор", "Администратор"]
LAST_NAMES = ["Иванов", "Смирнов", "Кузнецов", "Попов", "Васильев", "Петров",
              "Соколов", "Михайлов", "Новиков", "Федоров"]
FIRST_NAMES_M = ["Алексей", "Иван", "Дмитрий", "Сергей", "Андрей", "Павел"]
FIRST_NAMES_F = ["Анна", "Мария", "Елена", "Ольга", "Татьяна", "Наталья"]
PATRONYMICS_M = ["Алексеевич", "Иванович", "Дмитриевич", "Сергеевич"]
PATRONYMICS_F = ["Алексеевна", "Ивановна", "Дмитриевна", "Сергеевна"]
STREETS = ["ул. Мира", "ул. Лесная", "ул. Садовая", "пр-т Победы", "ул. Школьная"]
ISSUERS = ["ОВД района", "Отделение УФМС", "МВД по округу"]
PROPERTY_TYPES = ["Квартира", "Дом", "Коммерческое"]
SETTLEMENT_PREFIXES = ["г. ", "п. ", "д. ", "с. "]


def _pick(seed, field, values, *keys) -> Column:
    return D.choice(seed, field, values, *keys)


def _person_name(seed: int, key: str) -> Column:
    female = D.uniform(seed, "gender", key) < 0.5
    last = _pick(seed, "last", LAST_NAMES, key)
    first = F.when(female, _pick(seed, "first_f", FIRST_NAMES_F, key)).otherwise(
        _pick(seed, "first_m", FIRST_NAMES_M, key))
    patr = F.when(female, _pick(seed, "patr_f", PATRONYMICS_F, key)).otherwise(
        _pick(seed, "patr_m", PATRONYMICS_M, key))
    last = F.when(female, F.concat(last, F.lit("а"))).otherwise(last)
    return F.struct(last.alias("last"), first.alias("first"), patr.alias("patr"),
                    F.when(female, F.lit("Ж")).otherwise(F.lit("М")).alias("gender"))


def _address(seed: int, key: str) -> Column:
    return F.concat(_pick(seed, "prefix", SETTLEMENT_PREFIXES, key),
                    _pick(seed, "city", CITIES, key), F.lit(", "),
                    _pick(seed, "street", STREETS, key), F.lit(", д. "),
                    D.randint(seed, "house", 1, 200, key).cast("string"))


def _phone(seed: int, key: str) -> Column:
    return F.format_string("+7 9%02d %03d-%02d-%02d",
                           D.randint(seed, "ph1", 0, 99, key), D.randint(seed, "ph2", 0, 999, key),
                           D.randint(seed, "ph3", 0, 99, key), D.randint(seed, "ph4", 0, 99, key))


def _cadastral(seed: int, key: str) -> Column:
    """Cadastral number text: district:block:quarter:lot, as 2, 2, 6 and up
    to 3 digits."""
    return F.format_string("%d:%d:%d:%d", D.randint(seed, "cad1", 10, 99, key),
                           D.randint(seed, "cad2", 10, 99, key),
                           D.randint(seed, "cad3", 100000, 999999, key),
                           D.randint(seed, "cad4", 1, 999, key))


def _steps(count: Column) -> Column:
    """[1, 2, ..., count], empty when count is 0."""
    return F.filter(F.sequence(F.lit(1), F.greatest(count, F.lit(1))), lambda i: i <= count)


def _ids(spark: SparkSession, n: int, name: str) -> DataFrame:
    return spark.range(1, n + 1).select(F.col("id").alias(name))


# --------------------------------------------------------------------- HR

def hr_departments(spark: SparkSession, n: int, seed: int = 42) -> DataFrame:
    """n departments; names are unique through an id suffix."""
    k = "department_id"
    return _ids(spark, n, k).select(
        k, F.concat(_pick(seed, "dname", DEPARTMENT_WORDS, k), F.lit(" №"),
                    F.col(k).cast("string")).alias("name"),
        _pick(seed, "dcity", CITIES, k).alias("location"))


def hr_positions(spark: SparkSession, n: int, seed: int = 42) -> DataFrame:
    """n positions; minimum 30k-60k, maximum 20k-80k above the minimum."""
    k = "position_id"
    low = D.randint(seed, "min_salary", 30000, 60000, k)
    return _ids(spark, n, k).select(
        k, F.concat(_pick(seed, "pname", POSITION_WORDS, k), F.lit(" "),
                    F.col(k).cast("string")).alias("name"),
        low.alias("min_salary"),
        (low + D.randint(seed, "band", 20000, 80000, k)).alias("max_salary"))


def hr_employees(spark: SparkSession, n: int, n_departments: int, n_positions: int,
                 seed: int = 42, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """n employees aged 18-70, hired after turning 18, 90% active, salary
    40k-150k, each in one of the generated departments and positions."""
    k = "employee_id"
    today = F.lit(as_of)
    age = D.randint(seed, "age", 18, 70, k)
    birth = F.date_sub(F.add_months(today, (-age * 12).cast("int")),
                       D.randint(seed, "birth_day", 0, 364, k).cast("int"))
    adult = F.add_months(birth, 18 * 12)
    span = F.greatest(F.datediff(today, adult), F.lit(0))
    hired = F.date_add(adult, F.floor(D.uniform(seed, "hire", k) * (span + 1)).cast("int"))
    person = _person_name(seed, k)
    return _ids(spark, n, k).select(
        k, person["last"].alias("last_name"), person["first"].alias("first_name"),
        person["patr"].alias("patronymic"), birth.alias("birth_date"),
        person["gender"].alias("gender"), _address(seed, k).alias("address"),
        _phone(seed, k).alias("phone"),
        F.concat(F.lit("employee"), F.col(k).cast("string"), F.lit("@example.com")).alias("email"),
        F.least(hired, today).alias("hire_date"),
        F.when(D.uniform(seed, "status", k) < 0.9, F.lit("active"))
        .otherwise(F.lit("terminated")).alias("status"),
        D.randint(seed, "dept", 1, n_departments, k).alias("department_id"),
        D.randint(seed, "pos", 1, n_positions, k).alias("position_id"),
        D.randint(seed, "salary", 40000, 150000, k).alias("salary"))


def salary_history(employees: DataFrame, seed: int = 42,
                   as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Per employee a starting row at the hire date and 0-4 raises
    (weights .2/.3/.3/.1/.1); values start from 30k, never decrease and end
    at the current salary; dates are sorted between hire and ``as_of``."""
    k = "employee_id"
    raises = D.weighted_choice(seed, "raises", [0, 1, 2, 3, 4], [2, 3, 3, 1, 1], k)
    base = employees.select(k, "hire_date", "salary", raises.cast("int").alias("_k"))
    steps = _steps(F.col("_k"))
    days = F.greatest(F.datediff(F.lit(as_of), F.col("hire_date")), F.lit(0))
    offsets = F.array_sort(F.transform(
        steps, lambda i: F.floor(D.uniform(seed, "day", k, i) * (days + 1)).cast("int")))
    # The hire row and k raises: k sorted draws between 30k and the current
    # salary, then the current salary itself on the last raise (a single row
    # with the current salary when there is no raise).
    top = F.greatest(F.col("salary"), F.lit(30000)).cast("long")
    draws = F.array_sort(F.transform(
        steps, lambda i: D.randint(seed, "raise", F.lit(30000).cast("long"), top, k, i)))
    values = F.when(F.col("_k") == 0, F.array(F.col("salary").cast("long"))).otherwise(
        F.concat(draws, F.array(F.col("salary").cast("long"))))
    dates = F.when(F.col("_k") == 0, F.array(F.col("hire_date"))).otherwise(
        F.concat(F.array(F.col("hire_date")),
                 F.transform(offsets, lambda d: F.date_add(F.col("hire_date"), d))))
    rows = base.select(k, F.posexplode(F.arrays_zip(dates.alias("d"), values.alias("v"))))
    return rows.select((F.col(k) * 8 + F.col("pos")).alias("history_id"), k,
                       F.col("col.d").alias("change_date"),
                       F.col("col.v").alias("new_salary"))


# ------------------------------------------------------------- registry

def registry_owners(spark: SparkSession, n: int, seed: int = 42) -> DataFrame:
    """n owners with name, passport parts, issuer, address, phone and email."""
    k = "owner_id"
    person = _person_name(seed, k)
    return _ids(spark, n, k).select(
        k, F.concat_ws(" ", person["last"], person["first"], person["patr"]).alias("full_name"),
        D.randint(seed, "pser", 1000, 9999, k).alias("passport_series"),
        D.randint(seed, "pnum", 100000, 999999, k).alias("passport_number"),
        _pick(seed, "issuer", ISSUERS, k).alias("passport_issued_by"),
        _address(seed, k).alias("address"), _phone(seed, k).alias("phone"),
        F.concat(F.lit("owner"), F.col(k).cast("string"), F.lit("@example.com")).alias("email"))


def _indexed(df: DataFrame, id_col: str, index_col: str) -> DataFrame:
    return global_row_index(df.select(id_col).distinct(), [F.col(id_col)], index_col)


def registry_properties(spark: SparkSession, owners: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """n properties with 1-3 distinct owners (weights .7/.2/.1) whose shares,
    in whole hundredths of at least 0.10, sum to one; area 20-200, rooms 1-5,
    floor 1-25, build year 1950-2024."""
    k = "property_id"
    idx = _indexed(owners, "owner_id", "_oi")
    n_owners = idx.count()
    count = F.least(D.weighted_choice(seed, "owners", [1, 2, 3], [7, 2, 1], k),
                    F.lit(n_owners)).cast("int")
    first = D.randint(seed, "owner0", 0, n_owners - 1, k)
    step = D.randint(seed, "ostep", 1, max(1, (n_owners - 1) // 2), k)
    # Shares in hundredths: every owner gets at least 10, the rest is split.
    cut1 = D.randint(seed, "cut1", 10, 90, k)
    cut2 = D.randint(seed, "cut2", 10, 80, k)
    shares = (F.when(count == 1, F.array(F.lit(100)))
              .when(count == 2, F.array(cut1, 100 - cut1))
              .otherwise(F.array(cut2, F.floor((100 - cut2 - 10) / 2) + 5,
                                 100 - cut2 - (F.floor((100 - cut2 - 10) / 2) + 5))))
    base = _ids(spark, n, k).select(
        k, count.alias("_n"), first.alias("_first"), step.alias("_step"),
        shares.alias("_shares"))
    picks = base.select(k, F.posexplode(F.slice("_shares", 1, F.col("_n"))).alias("_j", "_s"),
                        "_first", "_step")
    picks = picks.withColumn("_oi", (F.col("_first") + F.col("_j") * F.col("_step")) % n_owners)
    picks = picks.join(idx, "_oi").select(k, "_j", "owner_id", (F.col("_s") / 100.0).alias("share"))
    info = picks.groupBy(k).agg(F.to_json(F.transform(
        F.array_sort(F.collect_list(F.struct("_j", "owner_id", "share"))),
        lambda x: F.struct(x["owner_id"].alias("owner_id"), x["share"].alias("share"))))
        .alias("owner_info"))
    props = _ids(spark, n, k).select(
        k, _address(seed, k).alias("address"),
        _pick(seed, "ptype", PROPERTY_TYPES, k).alias("property_type"),
        F.round(D.uniform_between(seed, "area", 20.0, 200.0, k), 1).alias("area"),
        D.randint(seed, "rooms", 1, 5, k).alias("rooms"),
        D.randint(seed, "floor", 1, 25, k).alias("floor"),
        D.randint(seed, "built", 1950, 2024, k).alias("build_year"),
        _cadastral(seed, k).alias("cadastral_number"))
    return props.join(info, k, "left")


def registry_price_history(properties: DataFrame, seed: int = 42,
                           as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Per property a price series from 2015-01-01 at 1M-20M with 0-3 changes
    (weights .3/.4/.2/.1) of -15% to +25% each, truncated to whole roubles,
    at sorted dates up to ``as_of``."""
    k = "property_id"
    start = date(2015, 1, 1)
    changes = D.weighted_choice(seed, "changes", [0, 1, 2, 3], [3, 4, 2, 1], k).cast("int")
    base = properties.select(k, changes.alias("_k"),
                             D.randint(seed, "p0", 1_000_000, 20_000_000, k).alias("_p0"))
    steps = _steps(F.col("_k"))
    span = (as_of - start).days
    offsets = F.array_sort(F.transform(
        steps, lambda i: D.randint(seed, "pday", 1, span, k, i).cast("int")))
    pct = F.transform(steps, lambda i: D.uniform_between(seed, "pct", -0.15, 0.25, k, i))
    prices = F.aggregate(pct, F.array(F.col("_p0")),
                         lambda acc, p: F.concat(acc, F.array(
                             F.floor(F.element_at(acc, -1) * (F.lit(1.0) + p)).cast("long"))))
    dates = F.concat(F.array(F.lit(start)),
                     F.transform(offsets, lambda d: F.date_add(F.lit(start), d)))
    rows = base.select(k, F.posexplode(F.arrays_zip(dates.alias("d"), prices.alias("p"))))
    return rows.select((F.col(k) * 8 + F.col("pos")).alias("price_history_id"), k,
                       F.col("col.d").alias("change_date"), F.col("col.p").alias("new_price"))


def registry_deals(spark: SparkSession, properties: DataFrame, owners: DataFrame, n: int,
                   seed: int = 42, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """n deals: a drawn property that lists an owner, a seller among its
    listed owners, a different buyer; price 0.5M-30M; dated in the five years
    before ``as_of``. Ownership is not updated."""
    k = "transaction_id"
    owned = properties.filter(F.exists(F.from_json("owner_info", OWNER_INFO), lambda o: o["owner_id"].isNotNull()))
    pidx = _indexed(owned, "property_id", "_pi")
    n_props = pidx.count()
    oidx = _indexed(owners, "owner_id", "_oi")
    n_owners = oidx.count()
    lists = properties.select("property_id", F.from_json("owner_info", OWNER_INFO).alias("_own"))
    base = _ids(spark, n, k).select(
        k, D.randint(seed, "prop", 0, n_props - 1, k).alias("_pi"))
    j = base.join(pidx, "_pi").join(lists, "property_id", "left")
    listed = F.filter(F.coalesce("_own", F.array().cast(OWNER_INFO)),
                      lambda o: o["owner_id"].isNotNull())
    pos = D.randint(seed, "seller", 1, F.greatest(F.size(listed), F.lit(1)), k).cast("int")
    j = j.withColumn("_seller_listed", F.when(F.size(listed) > 0,
                                              F.element_at(listed, pos)["owner_id"]))
    any_owner = D.randint(seed, "anyseller", 0, n_owners - 1, k)
    with_seller_idx = j.join(oidx.withColumnRenamed("owner_id", "_seller_listed")
                             .withColumnRenamed("_oi", "_si"), "_seller_listed", "left")
    seller_idx = F.coalesce(F.col("_si"), any_owner)
    buyer_idx = (seller_idx + 1 + D.randint(seed, "buyer", 0, max(n_owners - 2, 0), k)) % n_owners
    d = with_seller_idx.select(k, "property_id", "_seller_listed",
                               seller_idx.alias("_s_idx"), buyer_idx.alias("_b_idx"))
    d = (d.join(oidx.select(F.col("_oi").alias("_s_idx"), F.col("owner_id").alias("_seller_any")),
                "_s_idx", "left")
         .join(oidx.select(F.col("_oi").alias("_b_idx"), F.col("owner_id").alias("buyer_id")),
               "_b_idx", "left"))
    days = 5 * 365
    person = _person_name(seed, k)
    return d.select(
        k, F.date_sub(F.lit(as_of), D.randint(seed, "ddate", 0, days, k).cast("int")).alias("date"),
        "property_id",
        F.coalesce("_seller_listed", "_seller_any").alias("seller_id"), "buyer_id",
        D.randint(seed, "price", 500_000, 30_000_000, k).alias("price"),
        F.concat_ws(" ", F.lit("Нотариус"), person["last"], person["first"], person["patr"])
        .alias("notary"))


# ------------------------------------------- the notebook's registry variant
# A second, simpler layout of the registry: owners carry a share as a
# fraction text, objects list their owners as comma-joined ids, and price
# records are an archive of rising values with noise, in no date order.

OBJECT_TYPES = ["квартира", "дом", "коммерческое"]


def notebook_owners(spark: SparkSession, n: int, seed: int = 42) -> DataFrame:
    """n owners with a name, a passport text and a share of 1/1 to 1/4."""
    k = "owner_id"
    person = _person_name(seed, k)
    return _ids(spark, n, k).select(
        k, F.concat_ws(" ", person["last"], person["first"], person["patr"]).alias("full_name"),
        F.format_string("%04d %06d", D.randint(seed, "nser", 1000, 9999, k),
                        D.randint(seed, "nnum", 100000, 999999, k)).alias("passport"),
        F.concat(F.lit("1/"), D.randint(seed, "nshare", 1, 4, k).cast("string")).alias("share"))


def notebook_objects(spark: SparkSession, owners: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """n objects with 1-2 distinct owners (weights .8/.2) as comma-joined ids;
    area 20-500, rooms 1-10, floor 1-30, build year 1950-2024."""
    k = "object_id"
    idx = _indexed(owners, "owner_id", "_oi")
    n_owners = idx.count()
    count = F.least(D.weighted_choice(seed, "nowners", [1, 2], [8, 2], k),
                    F.lit(n_owners)).cast("int")
    first = D.randint(seed, "nowner0", 0, n_owners - 1, k)
    other = (first + 1 + D.randint(seed, "nowner1", 0, max(n_owners - 2, 0), k)) % n_owners
    picks = (_ids(spark, n, k)
             .select(k, F.explode(F.slice(F.array(first, other), 1, count)).alias("_oi"))
             .join(idx, "_oi")
             .groupBy(k).agg(F.array_join(F.array_sort(F.collect_list(
                 F.col("owner_id").cast("string"))), ",").alias("owner_ids")))
    objects = _ids(spark, n, k).select(
        k, _address(seed, k).alias("address"),
        _pick(seed, "otype", OBJECT_TYPES, k).alias("type"),
        F.round(D.uniform_between(seed, "oarea", 20.0, 500.0, k), 1).alias("area"),
        D.randint(seed, "orooms", 1, 10, k).alias("rooms"),
        D.randint(seed, "ofloor", 1, 30, k).alias("floor"),
        D.randint(seed, "obuilt", 1950, 2024, k).alias("build_year"),
        F.format_string("%d:%d:%d:%d", D.randint(seed, "ocad1", 10, 99, k),
                        D.randint(seed, "ocad2", 10, 99, k),
                        D.randint(seed, "ocad3", 1000000, 9999999, k),
                        D.randint(seed, "ocad4", 10, 99, k)).alias("cadastral_number"))
    return objects.join(picks, k, "left")


def notebook_transactions(spark: SparkSession, objects: DataFrame, owners: DataFrame, n: int,
                          seed: int = 42, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """n deals: any object, any seller, a different buyer; 1.5M-50M; dated in
    the five years before ``as_of``."""
    k = "transaction_id"
    obj = _indexed(objects, "object_id", "_xi")
    n_obj = obj.count()
    idx = _indexed(owners, "owner_id", "_oi")
    n_owners = idx.count()
    seller = D.randint(seed, "tseller", 0, n_owners - 1, k)
    buyer = (seller + 1 + D.randint(seed, "tbuyer", 0, max(n_owners - 2, 0), k)) % n_owners
    person = _person_name(seed, k)
    base = _ids(spark, n, k).select(
        k, D.randint(seed, "tobj", 0, n_obj - 1, k).alias("_xi"),
        seller.alias("_s"), buyer.alias("_b"),
        F.date_sub(F.lit(as_of), D.randint(seed, "tdate", 0, 5 * 365, k).cast("int")).alias("date"),
        D.randint(seed, "tprice", 1_500_000, 50_000_000, k).alias("price"),
        F.concat_ws(" ", F.lit("Нотариус"), person["last"], person["first"]).alias("notary"))
    return (base.join(obj, "_xi")
            .join(idx.select(F.col("_oi").alias("_s"), F.col("owner_id").alias("seller_id")), "_s")
            .join(idx.select(F.col("_oi").alias("_b"), F.col("owner_id").alias("buyer_id")), "_b")
            .select(k, "date", "object_id", "seller_id", "buyer_id", "price", "notary"))


def notebook_price_archive(objects: DataFrame, seed: int = 42,
                           as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """2-3 archive rows per object: a base of 1.5M-45M rising 0.1M-1M per row,
    plus noise of -0.5M to +5M, at dates in the ten years before ``as_of``,
    in no particular order."""
    k = "object_id"
    rows = D.randint(seed, "arows", 2, 3, k).cast("int")
    base = objects.select(k, rows.alias("_n"),
                          D.randint(seed, "abase", 1_500_000, 45_000_000, k).alias("_base"))
    steps = F.sequence(F.lit(0), F.col("_n") - 1)
    rises = F.transform(steps, lambda i: D.randint(seed, "arise", 100_000, 1_000_000, k, i))
    running = F.transform(steps, lambda i: F.aggregate(
        F.slice(rises, 1, i), F.lit(0).cast("long"), lambda acc, x: acc + x))
    values = F.transform(F.arrays_zip(steps.alias("i"), running.alias("r")), lambda z: (
        F.col("_base") + z["r"] + D.randint(seed, "anoise", -500_000, 5_000_000, k, z["i"])))
    dates = F.transform(steps, lambda i: F.date_sub(
        F.lit(as_of), D.randint(seed, "aday", 0, 10 * 365, k, i).cast("int")))
    out = base.select(k, F.posexplode(F.arrays_zip(dates.alias("d"), values.alias("v"))))
    return out.select((F.col(k) * 8 + F.col("pos")).alias("archive_id"), k,
                      F.col("col.d").alias("change_date"), F.col("col.v").alias("new_price"))
