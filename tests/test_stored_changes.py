"""Merges that rewrite only what they touch: grade history and open roles."""

import os
import random

import pytest
from pyspark.sql import functions as F

from martlet.jobs import graph as graph_jobs
from martlet.operators.merge import insert_if_absent, update_from, upsert
from martlet.plans import graph
from martlet.sources.buckets import BucketedTable


def files_of(folder):
    return {os.path.join(place, name): os.stat(os.path.join(place, name)).st_mtime_ns
            for place, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def test_one_changed_key_rewrites_one_bucket(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = spark.range(1000).selectExpr("id", "'old' AS value")
    table = BucketedTable(spark, path, rows.schema, ["id"], buckets=16)
    assert table.read().count() == 0
    table.merge(rows, lambda stored, incoming: upsert(stored, incoming, ["id"]))
    before = files_of(path)
    change = spark.createDataFrame([(7, "new")], rows.schema)
    table.merge(change, lambda stored, incoming: upsert(stored, incoming, ["id"]))
    after = files_of(path)
    changed = {os.path.dirname(f) for f in before.keys() ^ after.keys()}
    assert len(changed) == 1
    assert all(after[f] == before[f] for f in before.keys() & after.keys())
    expected = {i: "old" for i in range(1000)} | {7: "new"}
    assert {r.id: r.value for r in table.read().collect()} == expected

    again = BucketedTable(spark, path, rows.schema, ["id"], buckets=16)
    more = spark.createDataFrame([(7, "ignored"), (1000, "added")], rows.schema)
    again.merge(more, lambda stored, incoming: insert_if_absent(stored, incoming, ["id"]))
    again.merge(spark.createDataFrame([(9, "set"), (5000, "unknown")], rows.schema),
                lambda stored, incoming: update_from(stored, incoming, ["id"], ["value"]))
    expected |= {1000: "added", 9: "set"}
    assert {r.id: r.value for r in again.read().collect()} == expected
    # All rows of a bucket may go.
    again.merge(again.read(), lambda stored, incoming: stored.where("id > 990"))
    assert sorted(r.id for r in again.read().collect()) == list(range(991, 1001))
    again.merge(rows.limit(0), lambda stored, incoming: incoming)


def plain_history(rows):
    """Replay a pair's deliveries in order."""
    periods = []
    for student, course in {(r[0], r[1]) for r in rows if None not in r[:2]}:
        largest = None
        own = sorted({r[3] for r in rows if r[:2] == (student, course)})
        open_period = None
        for time in own:
            now = max((r[2] for r in rows if r[:2] == (student, course) and r[3] <= time and r[2] is not None),
                      default=None)
            if now != largest:
                if open_period:
                    periods.append((*open_period, time))
                largest = now
                open_period = (student, course, int(now), time) if now in ("2", "3", "4", "5") else None
        if open_period:
            periods.append((*open_period, None))
    return periods


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_open_roles_after_random_edits(spark, small_dir, tmp_path, seed):
    draw = random.Random(seed)
    tables = graph_jobs._graph_tables(spark, small_dir)
    skills, knowledge, competencies, ck, roles, rc = tables

    def some(table, share):
        return table.sample(share, seed=seed)

    edits = {"remove_skills": some(skills, 0.02), "remove_competency_knowledge": some(ck, 0.02),
             "add_competency_knowledge": some(ck, 0.02).withColumn("knowledge_id", F.col("knowledge_id") % 400 + 1),
             "remove_role_competency": some(rc, 0.05),
             "add_role_competency": some(rc, 0.05).withColumn("competency_id", F.col("competency_id") % 120 + 1),
             "add_skills": some(skills, 0.02).withColumn("knowledge_id", F.col("knowledge_id") % 400 + 1)}
    edits = {k: spark.createDataFrame(v.collect(), v.schema) for k, v in edits.items() if draw.random() < 0.7}
    before = {tuple(r) for r in graph.open_roles(*tables).collect()}
    after = {tuple(r) for r in graph.recompute_eligibility(*tables, **edits).collect()}

    store = BucketedTable(spark, str(tmp_path / "roles"), graph.open_roles(*tables).schema, ["employee_id"])
    store.merge(graph.open_roles(*tables), lambda stored, incoming: incoming)
    changes = graph_jobs.update_open_roles(store, tables, edits).collect()
    assert {(r.employee_id, r.role_id) for r in changes if r.change == "lost"} == before - after
    assert {(r.employee_id, r.role_id) for r in changes if r.change == "gained"} == after - before
    assert {tuple(r) for r in store.read().collect()} == after
    granted = {tuple(r) for r in graph.granted_competencies(
        graph.edit_rows(skills, edits.get("add_skills"), edits.get("remove_skills")), knowledge, competencies,
        graph.edit_rows(ck, edits.get("add_competency_knowledge"), edits.get("remove_competency_knowledge"))).collect()}
    needs = {tuple(r) for r in graph.edit_rows(
        rc, edits.get("add_role_competency"), edits.get("remove_role_competency")).collect()}
    for r in changes:
        missing = sorted({c for role, c in needs if role == r.role_id and (r.employee_id, c) not in granted})
        assert r.missing_competencies == (missing if r.change == "lost" else [])


def test_no_edit_changes_no_role(spark, small_dir):
    none = spark.createDataFrame([], "employee_id bigint, full_name string, knowledge_id bigint")
    assert graph_jobs.eligibility_changes(spark, small_dir, add_skills=none).count() == 0
