"""Owners after all deals, against a plain replay."""

import json
import random
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from martlet.jobs import real_estate as jobs
from martlet.plans import ownership, price_index
from martlet.sources.tables import Tables

DEAL = "transaction_id bigint, property_id bigint, date date, seller_id bigint, buyer_id bigint"


def plain_replay(properties, deals):
    """Apply one deal after the other."""
    held, acquired, rejected = {}, {}, set()
    for number, info in properties:
        shares = held[number] = defaultdict(float)
        try:
            owners = json.loads(info) if info else []
        except ValueError:
            owners = []
        for owner in owners:
            if owner.get("owner_id") is not None and owner.get("share") is not None:
                shares[owner["owner_id"]] += owner["share"]
    for key, number, day, seller, buyer in sorted(set(deals), key=lambda d: (d[2] or date.min, d[0])):
        if day is None or seller is None or seller not in held.get(number, {}):
            rejected.add(key)
            continue
        share = held[number].pop(seller)
        held[number][buyer] += share
        acquired[number, buyer] = day
    return {(n, o): (s, acquired.get((n, o))) for n, shares in held.items() for o, s in shares.items()}, rejected


def assert_same_owners(owners, rejected, expected, expected_rejected):
    found = {(r.property_id, r.owner_id): r for r in owners.collect()}
    assert found.keys() == expected.keys()
    for key, (share, acquired) in expected.items():
        assert found[key].share == pytest.approx(share) and found[key].acquired == acquired
    rejected = [r.transaction_id for r in rejected.collect()]
    assert sorted(rejected) == sorted(expected_rejected)


def test_owners_equal_a_plain_replay(spark):
    draw = random.Random(2)
    day = date(2024, 1, 1)
    properties = [(i, json.dumps([{"owner_id": draw.randrange(5), "share": draw.choice([0.25, 0.5, 0.0])}
                                  for _ in range(draw.randrange(4))])) for i in range(400)]
    properties += [(400, None), (401, '[{"owner_id": 1, "sh'), (402, '[{"owner_id": 1}, {"share": 0.5}]'),
                   (403, '[{"owner_id": 0, "share": 1.0}]')]
    deals = [(i, draw.randrange(405), draw.choice([None, *[day + timedelta(draw.randrange(9))] * 9]),
              draw.choice([None, *range(5), *range(5)]), draw.randrange(5)) for i in range(4000)]
    # One property changes hands again and again.
    deals += [(10_000 + i, 403, day + timedelta(20 + i), i % 7, (i + 1) % 7) for i in range(300)]
    deals += deals[::10]
    expected, expected_rejected = plain_replay(properties, deals)
    assert len(expected_rejected) > 500
    owners, rejected = ownership.replay_deals(
        spark.createDataFrame(properties, "property_id bigint, owner_info string"),
        spark.createDataFrame(deals, DEAL).repartition(5))
    assert_same_owners(owners, rejected, expected, expected_rejected)


def test_owners_of_given_tables(spark, odd_dir):
    t = Tables(spark, odd_dir)
    deals = t.deals.select("transaction_id", "property_id", "date", "seller_id", "buyer_id")
    expected, expected_rejected = plain_replay(
        [tuple(r) for r in t.properties.select("property_id", "owner_info").collect()], [tuple(r) for r in deals.collect()])
    owners, rejected = ownership.replay_deals(t.properties, deals)
    assert_same_owners(owners, rejected, expected, expected_rejected)
    assert jobs.current_owners(spark, odd_dir).count() == len(expected)


def test_owner_groups_equal_a_plain_search(spark):
    draw = random.Random(4)
    owners = list(range(1, 400))
    lists = [(i, json.dumps([{"owner_id": draw.randrange(1, 420), "share": 0.5} for _ in range(draw.choice([1, 1, 2, 3]))]))
             for i in range(90)] + [(90, None), (91, "[{"), (92, '[{"owner_id": 7}, {"share": 1.0}, {"owner_id": 7}]')]
    # A developer who sells to many, and a long row of people who each sold to the next.
    deals = [(i, 5, 200 + i) for i in range(60)] + [(100 + i, 300 + i, 301 + i) for i in range(60)]
    deals += [(500, None, 9), (501, 9, 9), (502, 9, 1000)]
    near = {o: set() for o in owners}
    for _, text in lists[:90]:
        ids = {o["owner_id"] for o in json.loads(text)} & near.keys()
        for a in ids:
            near[a] |= ids - {a}
    for _, a, b in deals:
        if a in near and b in near and a != b:
            near[a].add(b)
            near[b].add(a)
    group = {}
    for owner in owners:
        found, ahead = set(), [owner] if owner not in group else []
        while ahead:
            if (one := ahead.pop()) not in found:
                found.add(one)
                ahead += near[one]
        group |= {o: (owner, len(found)) for o in found}
    got = ownership.owner_groups(
        spark.createDataFrame([(o,) for o in owners], "owner_id bigint"),
        spark.createDataFrame(lists, "property_id bigint, owner_info string"),
        spark.createDataFrame(deals, "transaction_id bigint, seller_id bigint, buyer_id bigint")).collect()
    assert {r.owner_id: (r.group_id, r.group_size, r.ties) for r in got} == {
        o: (*group[o], len(near[o])) for o in owners}


PRICED = "transaction_id bigint, property_id bigint, date date, price bigint"


def test_index_recovers_a_planted_path(spark):
    draw = random.Random(9)
    path = [1.0, 1.04, 1.1, 1.02, 0.97, 1.2, 1.25, 1.31]
    deals = []
    for number in range(3000):
        value = 10 ** draw.uniform(6, 9)
        for quarter in sorted(draw.choices(range(8), k=draw.randint(1, 4))):
            day = date(2021 + quarter // 4, quarter % 4 * 3 + draw.randint(1, 3), draw.randint(1, 28))
            deals.append((len(deals), number, day, round(value * path[quarter] * draw.gauss(1, 0.02))))
    deals += [(10 ** 6, 1, None, 5), (10 ** 6 + 1, 1, date(2021, 1, 1), 0), (10 ** 6 + 2, 1, date(2021, 1, 1), None)]
    # Two late quarters that no chain of sales links to the others.
    deals += [(10 ** 7, 9999, date(2030, 1, 1), 100), (10 ** 7 + 1, 9999, date(2030, 5, 1), 110)]
    found = price_index.repeat_sales_index(spark.createDataFrame(deals + deals[:50], PRICED)).collect()
    assert [r.price_index for r in found[8:]] == [None, None] and [r.pairs for r in found[8:]] == [1, 1]
    assert found[0].price_index == 100
    assert [r.price_index / 100 for r in found[:8]] == pytest.approx(path, rel=0.005)
    assert price_index.repeat_sales_index(spark.createDataFrame([], PRICED)).count() == 0


def test_index_is_the_least_squares_fit(spark, odd_dir):
    deals = Tables(spark, odd_dir).deals
    found = price_index.repeat_sales_index(deals).collect()
    sales = defaultdict(list)
    for key, number, day, price in {(r.transaction_id, r.property_id, r.date, r.price) for r in deals.collect()}:
        if day and price and price > 0:
            sales[number].append((day, key, price))
    quarters = [r.quarter_start for r in found]
    rows, changes = [], []
    for own in sales.values():
        own.sort()
        for (a, _, low), (b, _, high) in zip(own, own[1:]):
            first, last = (date(d.year, (d.month - 1) // 3 * 3 + 1, 1) for d in (a, b))
            if first != last:
                row = np.zeros(len(quarters))
                row[quarters.index(last)], row[quarters.index(first)] = 1, -1
                rows.append(row)
                changes.append(np.log(high / low))
    fit = np.linalg.lstsq(np.array(rows)[:, 1:], np.array(changes), rcond=None)[0]
    assert [r.price_index for r in found] == pytest.approx([100, *(100 * np.exp(fit))])
    assert sum(r.pairs for r in found) == 2 * len(rows)
