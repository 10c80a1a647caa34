"""Who owns what after all deals, and who is tied to whom.

A share moves only when its holder sells, and then as a whole. So each deal
leads on to the next sale by its buyer, and each registered owner to their
first sale. These steps form chains. Deals on a chain that starts at a
registered owner took place, all others were made by someone who held nothing,
and the last buyer on a chain holds the share today. Chains are followed by
doubling the length of the steps, so a property with very many deals takes few
rounds and is never replayed in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.operators.components import connected
from martlet.plans.real_estate import distinct_deals, owner_shares, parsed_owner_info
from martlet.sources.store import written


def next_sales(holdings: DataFrame, deals: DataFrame) -> DataFrame:
    """Everyone's ways to a share, with the sale by which they gave it away.

    ``holdings`` are registered shares. The result has ``bought``, the deal by
    which ``owner_id`` got the share, null if registered, with its ``share``;
    and ``sold``, their next sale of the property, null if there is none.
    """
    sale = F.struct("date", "transaction_id").alias("time")
    events = holdings.select("property_id", "owner_id", "share", F.lit(None).cast("struct<date:date,id:bigint>")
                             .alias("time"), F.lit(True).alias("gets")).union(
        deals.select("property_id", "buyer_id", F.lit(None).cast("double"), sale, F.lit(True))).union(
        deals.select("property_id", "seller_id", F.lit(None).cast("double"), sale, F.lit(False)))
    # From the last event back, the sale seen last is the next one in time. A
    # purchase from oneself comes after its own sale.
    back = (Window.partitionBy("property_id", "owner_id").orderBy(F.col("time").desc_nulls_last(), F.col("gets").desc())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    sold = F.last(F.when(~F.col("gets"), F.col("time.id")), ignorenulls=True).over(back)
    return events.withColumn("sold", sold).where("gets").select(
        "property_id", "owner_id", "share", F.col("time.id").alias("bought"), "sold")


def follow(steps: DataFrame, starts: DataFrame) -> DataFrame:
    """The end of the chain of every ``id``, and whether a start leads to it.

    ``steps`` has an ``id`` and the ``next`` one, null at the end of a chain;
    ``starts`` has the ``id`` of some. Chains may join but have no circles.
    """
    state = written(steps.select("id", F.coalesce("next", "id").alias("end"), F.col("next").isNull().alias("done"))
                    .join(starts.select("id", F.lit(True).alias("found")).distinct(), "id", "left"), "chains")
    while True:
        done = state.where("not done").isEmpty()
        found = state.where("found").select(F.col("end").alias("id"), F.lit(True).alias("_found")).distinct()
        # An id whose end is not known steps on to where its present end leads.
        further = state.where("not done").select("id", "end").join(
            state.select(F.col("id").alias("end"), F.col("end").alias("_end"), F.col("done").alias("_done")),
            "end").drop("end")
        state = written(state.join(further, "id", "left").join(found, "id", "left").select(
            "id", F.coalesce("_end", "end").alias("end"), F.coalesce("_done", "done").alias("done"),
            F.coalesce("found", "_found").alias("found")), "chains")
        if done:
            return state.select("id", "end", F.col("found").isNotNull().alias("found"))


def replay_deals(properties: DataFrame, deals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Today's owners, and the deals that could not have taken place.

    Owners have ``property_id``, ``owner_id``, ``share``, and ``acquired``, the
    date on which they last bought. A rejected deal has a ``reason``: no date,
    no seller, no such property, or a seller who held nothing of it then.
    """
    deals = distinct_deals(deals)
    known = properties.select("property_id", F.lit(True).alias("_known"))
    deals = written(deals.join(known, "property_id", "left").withColumn("reason", F.when(
        F.col("date").isNull(), "no_date").when(F.col("seller_id").isNull(), "no_seller").when(
        F.col("_known").isNull(), "no_property")).drop("_known"), "deals")
    usable = deals.where("reason is null")
    holdings = (owner_shares(properties).where("owner_id is not null and share is not null")
                .groupBy("property_id", "owner_id").agg(F.sum("share").alias("share")))
    held = written(next_sales(holdings, usable), "held")
    registered = held.where("bought is null")
    chains = follow(held.where("bought is not null").select(F.col("bought").alias("id"), F.col("sold").alias("next")),
                    registered.where("sold is not null").select(F.col("sold").alias("id")))

    buyers = usable.select(F.col("transaction_id").alias("end"), "buyer_id")
    today = registered.join(chains.select(F.col("id").alias("sold"), "end"), "sold", "left").join(
        buyers, "end", "left").groupBy("property_id", F.coalesce("buyer_id", "owner_id").alias("owner_id")).agg(
        F.sum("share").alias("share"))
    judged = deals.join(chains.select(F.col("id").alias("transaction_id"), "found"), "transaction_id", "left")
    bought = judged.where("found").groupBy("property_id", F.col("buyer_id").alias("owner_id")).agg(
        F.max("date").alias("acquired"))
    rejected = judged.where("not coalesce(found, false)").withColumn(
        "reason", F.coalesce("reason", F.lit("not_owner"))).drop("found")
    return (today.join(bought, ["property_id", "owner_id"], "left")
            .select("property_id", "owner_id", "share", "acquired"), rejected)


def owner_ties(owners: DataFrame, properties: DataFrame, deals: DataFrame) -> DataFrame:
    """Distinct pairs ``a``, ``b`` of known owners who hold a property together or made a deal, both ways round."""
    known = owners.select("owner_id").distinct()
    lists = parsed_owner_info(properties).select(F.array_distinct(F.transform("owners", lambda o: o["owner_id"])).alias("ids"))
    together = lists.where(F.size("ids") > 1).select("ids", F.explode("ids").alias("a")).select("a", F.explode("ids").alias("b"))
    traded = deals.select(F.col("seller_id").alias("a"), F.col("buyer_id").alias("b"))
    pairs = together.union(traded).union(traded.select("b", "a")).where("a != b").distinct()
    for side in ("a", "b"):
        pairs = pairs.join(known.select(F.col("owner_id").alias(side)), side, "left_semi")
    return pairs.select("a", "b")


def owner_groups(owners: DataFrame, properties: DataFrame, deals: DataFrame) -> DataFrame:
    """Each owner's group of people tied by property or deals, its size, and their own direct ties."""
    pairs = written(owner_ties(owners, properties, deals), "owner-ties")
    ties = pairs.groupBy(F.col("a").alias("owner_id")).agg(F.count("*").alias("ties"))
    groups = written(connected(pairs.where("a > b")), "owner-groups")
    sizes = groups.groupBy("group").agg(F.count("*").alias("group_size"))
    return (owners.select("owner_id").distinct().join(groups.select(F.col("node").alias("owner_id"), "group"), "owner_id", "left")
            .join(sizes, "group", "left").join(ties, "owner_id", "left").select(
                "owner_id", F.coalesce("group", "owner_id").alias("group_id"),
                F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
                F.coalesce("ties", F.lit(0)).cast("bigint").alias("ties")))
