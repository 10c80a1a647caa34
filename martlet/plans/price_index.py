"""Price index from properties that were sold more than once.

Mean prices also move when other properties come to the market. Here each
property is compared with itself: two sales in a row give one observed change
between two quarters, and the index is the one that fits all changes best in
the sense of least squares. Sales are paired and summed by quarters on Spark.
What is left is a small system of equations with one unknown per quarter.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.operators.ranking import global_row_index
from martlet.plans.real_estate import distinct_deals


def quarter_changes(deals: DataFrame) -> DataFrame:
    """Per pair of quarters ``begin`` and ``end``: sales of one property in a row, and their summed log change."""
    priced = distinct_deals(deals).where("date is not null and price > 0").select(
        "property_id", "date", "transaction_id", "price")
    # Neighbours in one numbering of all sales, so no property is held by one task.
    sales = global_row_index(priced, [F.col("property_id"), F.col("date"), F.col("transaction_id")], "number")
    later = sales.select((F.col("number") - 1).alias("number"), F.col("property_id").alias("_same"),
                         F.col("date").alias("_date"), F.col("price").alias("_price"))
    quarters = F.date_trunc("quarter", "date").cast("date"), F.date_trunc("quarter", "_date").cast("date")
    return (sales.join(later, "number").where("property_id = _same")
            .select(quarters[0].alias("begin"), quarters[1].alias("end"), (F.ln("_price") - F.ln("price")).alias("change"))
            .where("begin != end").groupBy("begin", "end").agg(F.count("*").alias("pairs"), F.sum("change").alias("change")))


def fit_index(begin: np.ndarray, end: np.ndarray, pairs: np.ndarray, change: np.ndarray) -> np.ndarray:
    """Log index by quarter number, 0 for the first; NaN where no chain of pairs leads to the first."""
    size = int(max(begin.max(), end.max())) + 1
    system, target = np.zeros((size, size)), np.zeros(size)
    for row, other, sign in ((end, begin, 1), (begin, end, -1)):
        np.add.at(system, (row, row), pairs)
        np.add.at(system, (row, other), -pairs)
        np.add.at(target, row, sign * change)
    linked = np.arange(size) == 0
    while (further := linked | (system[:, linked] != 0).any(1)).sum() > linked.sum():
        linked = further
    found = np.full(size, np.nan)
    found[0] = 0
    own = np.flatnonzero(linked)[1:]
    found[own] = np.linalg.solve(system[np.ix_(own, own)], target[own])
    return found


def repeat_sales_index(deals: DataFrame) -> DataFrame:
    """Index by quarter, 100 in the first one, with the number of sales pairs that begin or end in it."""
    # One row per two quarters, whatever the number of deals.
    rows = quarter_changes(deals).orderBy("begin", "end").collect()
    quarters = sorted({r.begin for r in rows} | {r.end for r in rows})
    place = {q: i for i, q in enumerate(quarters)}
    schema = "quarter_start date, pairs bigint, price_index double"
    if not rows:
        return deals.sparkSession.createDataFrame([], schema)
    begin, end = (np.array([place[r[k]] for r in rows]) for k in ("begin", "end"))
    pairs, change = (np.array([r[k] for r in rows], float) for k in ("pairs", "change"))
    index = fit_index(begin, end, pairs, change)
    touching = np.bincount(begin, pairs, len(quarters)) + np.bincount(end, pairs, len(quarters))
    return deals.sparkSession.createDataFrame(
        [(q, int(touching[i]), None if np.isnan(index[i]) else float(100 * np.exp(index[i])))
         for i, q in enumerate(quarters)], schema)
