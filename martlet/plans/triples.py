"""The property registry as subject-predicate-object triples.

Owners, properties, deals and price records become typed subjects with
literal and link triples, so the registry can be queried as a graph: list
the members of a class, or see which classes link to which.

A triple is ``(subject, predicate, object, datatype)``; ``datatype`` is
'str', 'int' or 'float' for literals and null for type and link triples.
Null values give no triple, links are kept only when both ends exist, and
the output is a set.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.operators.repeats import split_repeats
from martlet.sources.schemas import OWNER_INFO

# Class names of the registry graph: owner, real-estate object, deal, price record.
OWNER, PROPERTY, DEAL, PRICE_RECORD = "Владелец", "ОбъектНедвижимости", "Сделка", "ЦеновойАрхив"
# Subject name prefixes, one per class.
SUBJECT_PREFIX = {OWNER: "Владелец_", PROPERTY: "Объект_", DEAL: "Сделка_",
                  PRICE_RECORD: "Архив_"}
TYPE = "type"

# Literal predicates: owner name and passport; property address, type,
# cadastral number, area and rooms; deal date, price and notary; price record
# date and new price.
OWNER_LITERALS = [("фио", "str"), ("паспорт", "str")]
PROPERTY_LITERALS = [("адрес", "str"), ("тип_объекта", "str"), ("кадастровый_номер", "str"),
                     ("площадь", "float"), ("комнаты", "int")]
DEAL_LITERALS = [("дата_сделки", "str"), ("цена_сделки", "int"), ("нотариус", "str")]
RECORD_LITERALS = [("дата_изменения", "str"), ("новая_цена", "int")]

# Link predicates: owner owns property; deal concerns property; deal seller
# and buyer; price record belongs to property.
OWNS, DEAL_PROPERTY, SELLER, BUYER, RECORD_PROPERTY = (
    "владеет_объектом", "относится_к_объекту", "продавец", "покупатель",
    "архив_привязан_к_объекту")


def subject(cls: str, id_col) -> Column:
    """Subject name of an entity: the class prefix and the id."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.concat(F.lit(SUBJECT_PREFIX[cls]), c.cast("string"))


def _triple(pred: str, obj: Column, datatype: str | None) -> Column:
    return F.struct(F.lit(pred).alias("predicate"), obj.cast("string").alias("object"),
                    F.lit(datatype).cast("string").alias("datatype"))


def _entity_triples(df: DataFrame, cls: str, id_col: str, literals: list) -> DataFrame:
    """Type triple plus one literal triple per non-null value, as a set.

    Only subjects with several rows can have a triple twice.
    """
    items = [_triple(TYPE, F.lit(cls), None)]
    items += [_triple(pred, value, dtype) for (pred, dtype), value in literals]
    single, others = (rows.select(subject(cls, id_col).alias("subject"), F.inline(F.array(*items)))
                      .filter(F.col("object").isNotNull()) for rows in split_repeats(df, [id_col]))
    return single.unionByName(others.distinct())


def _links(df: DataFrame, src_cls: str, src_col: str, pred: str, dst_cls: str,
           dst_col: str) -> DataFrame:
    return df.select(subject(src_cls, src_col).alias("subject"), F.lit(pred).alias("predicate"),
                     subject(dst_cls, dst_col).alias("object"),
                     F.lit(None).cast("string").alias("datatype"))


def registry_triples(owners: DataFrame, properties: DataFrame, deals: DataFrame,
                     price_history: DataFrame) -> DataFrame:
    """All type, literal and link triples of the registry, as a set."""
    passport = F.when(F.col("passport_series").isNotNull() & F.col("passport_number").isNotNull(),
                      F.concat_ws(" ", F.col("passport_series").cast("string"),
                                  F.col("passport_number").cast("string")))
    owner_t = _entity_triples(owners, OWNER, "owner_id", list(zip(
        OWNER_LITERALS, [F.col("full_name"), passport])))
    prop_t = _entity_triples(properties, PROPERTY, "property_id", list(zip(
        PROPERTY_LITERALS, [F.col("address"), F.col("property_type"),
                            F.col("cadastral_number"), F.col("area"), F.col("rooms")])))
    deal_t = _entity_triples(deals, DEAL, "transaction_id", list(zip(
        DEAL_LITERALS, [F.date_format("date", "yyyy-MM-dd"), F.col("price"),
                        F.col("notary")])))
    rec_t = _entity_triples(price_history, PRICE_RECORD, "price_history_id", list(zip(
        RECORD_LITERALS, [F.date_format("change_date", "yyyy-MM-dd"), F.col("new_price")])))

    links = registry_links(owners, properties, deals, price_history)
    return reduce(DataFrame.unionByName, [owner_t, prop_t, deal_t, rec_t, links])


def registry_links(owners: DataFrame, properties: DataFrame, deals: DataFrame,
                   price_history: DataFrame) -> DataFrame:
    """Link triples whose two ends both exist, as a set."""
    owner_ids = owners.select(F.col("owner_id").alias("_oid")).distinct()
    prop_ids = properties.select(F.col("property_id").alias("_pid")).distinct()

    def existing(df, col, ids, id_name):
        return df.join(ids, F.col(col) == F.col(id_name), "left_semi")

    shares = properties.select(
        "property_id", F.inline(F.from_json("owner_info", OWNER_INFO))).select(
        "property_id", "owner_id").distinct()
    owns = _links(existing(shares, "owner_id", owner_ids, "_oid"),
                  OWNER, "owner_id", OWNS, PROPERTY, "property_id")

    def of_deals(col):
        return deals.select("transaction_id", col).distinct()

    deal_links = [
        _links(existing(of_deals("property_id"), "property_id", prop_ids, "_pid"),
               DEAL, "transaction_id", DEAL_PROPERTY, PROPERTY, "property_id"),
        _links(existing(of_deals("seller_id"), "seller_id", owner_ids, "_oid"),
               DEAL, "transaction_id", SELLER, OWNER, "seller_id"),
        _links(existing(of_deals("buyer_id"), "buyer_id", owner_ids, "_oid"),
               DEAL, "transaction_id", BUYER, OWNER, "buyer_id"),
    ]
    rec = price_history.select("price_history_id", "property_id").distinct()
    rec_links = _links(existing(rec, "property_id", prop_ids, "_pid"),
                       PRICE_RECORD, "price_history_id", RECORD_PROPERTY, PROPERTY, "property_id")
    return reduce(DataFrame.unionByName, [owns, *deal_links, rec_links])


# The table that holds the subjects of each class, with its id column.
CLASS_SOURCES = {OWNER: ("owners", "owner_id"), PROPERTY: ("properties", "property_id"),
                 DEAL: ("deals", "transaction_id"),
                 PRICE_RECORD: ("price_history", "price_history_id")}

# Domain and range class of each link relation.
LINK_CLASSES = {OWNS: (OWNER, PROPERTY), DEAL_PROPERTY: (DEAL, PROPERTY),
                SELLER: (DEAL, OWNER), BUYER: (DEAL, OWNER),
                RECORD_PROPERTY: (PRICE_RECORD, PROPERTY)}


def registry_class_members(tables: dict, cls: str) -> DataFrame:
    """``class_members`` of the registry triples without building them: every
    subject of a class comes from one table, and each such row gets a type
    triple, so the members are that table's distinct ids."""
    if cls not in CLASS_SOURCES:
        any_table = next(iter(tables.values()))
        return any_table.sparkSession.createDataFrame([], "subject string")
    name, id_col = CLASS_SOURCES[cls]
    return (tables[name].filter(F.col(id_col).isNotNull())
            .select(subject(cls, id_col).alias("subject")).distinct())


def registry_class_graph(owners: DataFrame, properties: DataFrame, deals: DataFrame,
                         price_history: DataFrame) -> DataFrame:
    """``class_graph`` of the registry triples from the link triples alone.

    Both ends of every kept link are subjects with a type triple, and each
    relation always joins the same two classes, so the graph is the set of
    relations that have at least one link. This skips building the literal
    triples and the two joins with the type triples.
    """
    links = registry_links(owners, properties, deals, price_history)
    spark = owners.sparkSession
    classes = spark.createDataFrame(
        [(p, d, r) for p, (d, r) in LINK_CLASSES.items()],
        "predicate string, domain_class string, range_class string")
    used = links.select("predicate").distinct()
    return (used.join(F.broadcast(classes), "predicate")
            .select("domain_class", "predicate", "range_class"))


def class_members(triples: DataFrame, cls: str) -> DataFrame:
    """Distinct subjects typed with class ``cls``."""
    return (triples.filter((F.col("predicate") == TYPE) & (F.col("object") == cls))
            .select("subject").distinct())


def class_graph(triples: DataFrame) -> DataFrame:
    """Distinct (domain class, relation, range class) over link triples."""
    types = triples.filter(F.col("predicate") == TYPE).select(
        F.col("subject").alias("_node"), F.col("object").alias("_cls"))
    links = triples.filter(F.col("datatype").isNull() & (F.col("predicate") != TYPE))
    dom = types.select(F.col("_node").alias("subject"), F.col("_cls").alias("domain_class"))
    rng = types.select(F.col("_node").alias("object"), F.col("_cls").alias("range_class"))
    return (links.join(dom, "subject").join(rng, "object")
            .select("domain_class", "predicate", "range_class").distinct())


# DuckDB statements stating the same triples and class queries.

_OWNER_LIST_SQL = """try(json_transform(owner_info, '[{"owner_id":"BIGINT","share":"DOUBLE"}]'))"""

REAL_ESTATE_TRIPLES_SQL = f"""
WITH own AS (SELECT DISTINCT owner_id FROM owners),
prop AS (SELECT DISTINCT property_id FROM properties),
sh AS (SELECT property_id, unnest({_OWNER_LIST_SQL}) AS o FROM properties),
t AS (
  SELECT 'Владелец_' || owner_id AS subject, 'type' AS predicate, 'Владелец' AS object,
         CAST(NULL AS VARCHAR) AS datatype FROM owners
  UNION ALL SELECT 'Владелец_' || owner_id, 'фио', full_name, 'str' FROM owners
  UNION ALL SELECT 'Владелец_' || owner_id, 'паспорт',
         CAST(passport_series AS VARCHAR) || ' ' || CAST(passport_number AS VARCHAR), 'str'
         FROM owners
  UNION ALL SELECT 'Объект_' || property_id, 'type', 'ОбъектНедвижимости', NULL FROM properties
  UNION ALL SELECT 'Объект_' || property_id, 'адрес', address, 'str' FROM properties
  UNION ALL SELECT 'Объект_' || property_id, 'тип_объекта', property_type, 'str' FROM properties
  UNION ALL SELECT 'Объект_' || property_id, 'кадастровый_номер', cadastral_number, 'str'
         FROM properties
  UNION ALL SELECT 'Объект_' || property_id, 'площадь', CAST(area AS VARCHAR), 'float'
         FROM properties
  UNION ALL SELECT 'Объект_' || property_id, 'комнаты', CAST(rooms AS VARCHAR), 'int'
         FROM properties
  UNION ALL SELECT 'Сделка_' || transaction_id, 'type', 'Сделка', NULL FROM deals
  UNION ALL SELECT 'Сделка_' || transaction_id, 'дата_сделки', strftime(date, '%Y-%m-%d'), 'str'
         FROM deals
  UNION ALL SELECT 'Сделка_' || transaction_id, 'цена_сделки', CAST(price AS VARCHAR), 'int'
         FROM deals
  UNION ALL SELECT 'Сделка_' || transaction_id, 'нотариус', notary, 'str' FROM deals
  UNION ALL SELECT 'Архив_' || price_history_id, 'type', 'ЦеновойАрхив', NULL FROM price_history
  UNION ALL SELECT 'Архив_' || price_history_id, 'дата_изменения',
         strftime(change_date, '%Y-%m-%d'), 'str' FROM price_history
  UNION ALL SELECT 'Архив_' || price_history_id, 'новая_цена', CAST(new_price AS VARCHAR), 'int'
         FROM price_history
  UNION ALL SELECT 'Владелец_' || o.owner_id, 'владеет_объектом', 'Объект_' || property_id, NULL
         FROM sh WHERE o.owner_id IN (SELECT owner_id FROM own)
  UNION ALL SELECT 'Сделка_' || transaction_id, 'относится_к_объекту', 'Объект_' || property_id,
         NULL FROM deals WHERE property_id IN (SELECT property_id FROM prop)
  UNION ALL SELECT 'Сделка_' || transaction_id, 'продавец', 'Владелец_' || seller_id, NULL
         FROM deals WHERE seller_id IN (SELECT owner_id FROM own)
  UNION ALL SELECT 'Сделка_' || transaction_id, 'покупатель', 'Владелец_' || buyer_id, NULL
         FROM deals WHERE buyer_id IN (SELECT owner_id FROM own)
  UNION ALL SELECT 'Архив_' || price_history_id, 'архив_привязан_к_объекту',
         'Объект_' || property_id, NULL
         FROM price_history WHERE property_id IN (SELECT property_id FROM prop))
SELECT DISTINCT * FROM t WHERE object IS NOT NULL
"""

CLASS_MEMBERS_SQL = f"""
SELECT DISTINCT subject FROM ({REAL_ESTATE_TRIPLES_SQL})
WHERE predicate = 'type' AND object = 'ОбъектНедвижимости'
"""

CLASS_GRAPH_SQL = f"""
WITH t AS ({REAL_ESTATE_TRIPLES_SQL}),
ty AS (SELECT subject AS node, object AS cls FROM t WHERE predicate = 'type')
SELECT DISTINCT a.cls AS domain_class, l.predicate, b.cls AS range_class
FROM t l JOIN ty a ON l.subject = a.node JOIN ty b ON l.object = b.node
WHERE l.datatype IS NULL AND l.predicate <> 'type'
"""
