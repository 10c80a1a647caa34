"""Eligibility inference: a golden case with edits, and brute force checks."""

from collections import defaultdict

import pytest
from conftest import spark_rows

from martlet.jobs import graph as jobs
from martlet.plans import graph, triples

COMP_KNOWLEDGE = {1: [1, 2, 3], 2: [4, 5], 3: [1, 4, 5], 4: [5, 6, 7], 5: [1, 9],
                  6: [8, 9], 7: [4, 10], 8: [4, 5]}
ROLE_COMP = {1: [2, 3], 2: [2, 3], 3: [5], 4: [2, 4], 5: [3]}
SKILLS = {1: [1, 4, 5], 2: [1, 4, 5], 3: [1, 2, 9], 4: [5, 6, 7], 5: [5, 6, 7],
          6: [4, 5, 10], 7: [1, 2, 3]}


@pytest.fixture
def case(spark):
    knowledge = spark.createDataFrame([(k, f"k{k}") for k in range(1, 11)],
                                      "knowledge_id bigint, knowledge_name string")
    comps = spark.createDataFrame([(c, f"c{c}") for c in range(1, 9)],
                                  "competency_id bigint, competency_name string")
    roles = spark.createDataFrame([(r, f"r{r}") for r in range(1, 6)],
                                  "role_id bigint, role_name string")
    ck = spark.createDataFrame([(c, k) for c, ks in COMP_KNOWLEDGE.items() for k in ks],
                               "competency_id bigint, knowledge_id bigint")
    rc = spark.createDataFrame([(r, c) for r, cs in ROLE_COMP.items() for c in cs]
                               + [(4, 4)],  # a repeated edge
                               "role_id bigint, competency_id bigint")
    skills = spark.createDataFrame(
        [(e, f"e{e}", k) for e, ks in SKILLS.items() for k in ks] + [(7, "e7", 1)],
        "employee_id bigint, full_name string, knowledge_id bigint")
    return skills, knowledge, comps, ck, roles, rc


def grouped(rows):
    out = defaultdict(set)
    for a, b in rows:
        out[a].add(b)
    return dict(out)


def test_golden_inference(spark, case):
    skills, knowledge, comps, ck, roles, rc = case
    got_c = grouped(spark_rows(graph.granted_competencies(skills, knowledge, comps, ck)))
    assert got_c == {1: {2, 3, 8}, 2: {2, 3, 8}, 3: {5}, 4: {4}, 5: {4}, 6: {2, 7, 8}, 7: {1}}
    got_r = grouped(spark_rows(graph.open_roles(*case)))
    assert got_r == {1: {1, 2, 5}, 2: {1, 2, 5}, 3: {3}}


def test_edits_then_recompute(spark, case):
    skills, knowledge, comps, ck, roles, rc = case
    add_rc = spark.createDataFrame([(2, 1)], "role_id bigint, competency_id bigint")
    stored = graph.open_roles(*case)
    audit = spark_rows(graph.eligibility_audit(stored, skills, knowledge, comps, ck, rc.unionByName(add_rc)))
    assert sorted(audit) == [(1, 2, [1]), (2, 2, [1])]
    add_sk = spark.createDataFrame([(5, "e5", 1), (5, "e5", 4)],
                                   "employee_id bigint, full_name string, knowledge_id bigint")
    new = graph.all_skills_rows(knowledge.filter("knowledge_id <= 7 or knowledge_id = 9"),
                                8, "e8")
    out = grouped(spark_rows(graph.recompute_eligibility(
        *case, add_role_competency=add_rc, add_skills=add_sk.unionByName(new))))
    assert out[1] == {1, 5} and out[2] == {1, 5}
    assert out[5] == {1, 4, 5}
    assert out[8] == {1, 2, 3, 4, 5}
    removed = grouped(spark_rows(graph.recompute_eligibility(
        *case, remove_skills=spark.createDataFrame(
            [(3, "e3", 9)], "employee_id bigint, full_name string, knowledge_id bigint"))))
    assert 3 not in removed


def test_empty_requirements_and_unknown_skills(spark, case):
    skills, knowledge, comps, ck, roles, rc = case
    comps9 = comps.unionByName(spark.createDataFrame([(9, "c9")], comps.schema))
    roles6 = roles.unionByName(spark.createDataFrame([(6, "r6")], roles.schema))
    odd = skills.unionByName(spark.createDataFrame(
        [(20, "e20", None), (21, "e21", 999)], skills.schema))
    got_c = grouped(spark_rows(graph.granted_competencies(odd, knowledge, comps9, ck)))
    assert all(9 in cs for cs in got_c.values()) and got_c[20] == {9} and got_c[21] == {9}
    got_r = grouped(spark_rows(graph.open_roles(odd, knowledge, comps9, ck, roles6, rc)))
    assert got_r[20] == {6}
    profiles = {r[0]: r[2] for r in spark_rows(graph.employee_profiles(odd, knowledge))}
    assert profiles[20] == [] and profiles[21] == [] and profiles[7] == [1, 2, 3]


def _brute(spark, sf_dir):
    t = {n: spark_rows(getattr(jobs, "_graph_tables")(spark, sf_dir)[i])
         for i, n in enumerate(["skills", "knowledge", "comps", "ck", "roles", "rc"])}
    known = {r[0] for r in t["knowledge"]}
    held = defaultdict(set)
    emps = set()
    for e, _, k in t["skills"]:
        emps.add(e)
        if k in known:
            held[e].add(k)
    req = defaultdict(set)
    for c, k in t["ck"]:
        req[c].add(k)
    rreq = defaultdict(set)
    for r, c in t["rc"]:
        rreq[r].add(c)
    comps = {r[0] for r in t["comps"]}
    roles = {r[0] for r in t["roles"]}
    granted = {e: {c for c in comps if req[c] <= held[e]} for e in emps}
    opened = {e: {r for r in roles if rreq[r] <= granted[e]} for e in emps}
    return emps, held, req, rreq, comps, roles, granted, opened


def test_inference_matches_brute_force(spark, sf_dir):
    emps, held, req, rreq, comps, roles, granted, opened = _brute(spark, sf_dir)
    got_c = set(spark_rows(jobs.inferred_competencies(spark, sf_dir)))
    assert got_c == {(e, c) for e in emps for c in granted[e]}
    got_r = set(spark_rows(jobs.eligible_roles(spark, sf_dir)))
    assert got_r == {(e, r) for e in emps for r in opened[e]}
    gaps = spark_rows(jobs.competency_gaps(spark, sf_dir))
    assert len(gaps) == len(emps) * len(roles)
    for e, r, ok, missing in gaps:
        assert missing == sorted(rreq[r] - granted[e]) and ok == (not missing)
    kg = spark_rows(jobs.knowledge_gaps(spark, sf_dir))
    assert len(kg) == len(emps) * len(comps)
    for e, c, ok, missing in kg[:5000]:
        assert missing == sorted(req[c] - held[e]) and ok == (not missing)
    ready = {r[0]: r[1:] for r in spark_rows(jobs.role_readiness(spark, sf_dir))}
    for r in roles:
        miss = [len(rreq[r] - granted[e]) for e in emps]
        assert ready[r] == (miss.count(0), miss.count(1))
    emap = {r[0]: r[1:] for r in spark_rows(jobs.employee_map(spark, sf_dir))}
    for e in emps:
        assert emap[e] == (sorted(held[e]), sorted(granted[e]), sorted(opened[e]))


def test_requirement_edges_fail_on_missing_node(spark, case):
    skills, knowledge, comps, ck, roles, rc = case
    bad = ck.unionByName(spark.createDataFrame([(1, 77)], ck.schema))
    with pytest.raises(ValueError):
        graph.requirement_edges(bad, rc, knowledge, comps, roles)
    edges = spark_rows(graph.requirement_edges(ck, rc, knowledge, comps, roles))
    assert len(edges) == len(set(edges)) == 19 + 7 + 1


def test_triples_and_class_graph(spark, sf_dir):
    t = spark_rows(jobs.real_estate_triples(spark, sf_dir))
    assert len(t) == len(set(t))
    subjects_typed = {s for s, p, o, d in t if p == "type"}
    for s, p, o, d in t:
        assert s in subjects_typed
        if d is None and p != "type":
            assert o in subjects_typed
    cg = set(spark_rows(jobs.class_graph(spark, sf_dir)))
    assert (triples.DEAL, triples.SELLER, triples.OWNER) in cg
    assert (triples.DEAL, triples.BUYER, triples.OWNER) in cg
    members = spark_rows(jobs.class_members(spark, sf_dir))
    assert all(m[0].startswith("Объект_") for m in members)


GRAPH_ORACLES = [
    ("inferred_competencies", graph.INFERRED_COMPETENCIES_SQL),
    ("eligible_roles", graph.ELIGIBLE_ROLES_SQL),
    ("role_readiness", graph.ROLE_READINESS_SQL),
    ("employee_profiles", graph.EMPLOYEE_PROFILES_SQL),
    ("knowledge_demand", graph.KNOWLEDGE_DEMAND_SQL),
    ("graph_nodes", graph.GRAPH_NODES_SQL),
    ("requirement_edges", graph.REQUIREMENT_EDGES_SQL),
    ("requirement_lists", graph.REQUIREMENT_LISTS_SQL),
    ("knowledge_gaps", graph.KNOWLEDGE_GAPS_SQL),
    ("competency_gaps", graph.COMPETENCY_GAPS_SQL),
    ("employee_map", graph.EMPLOYEE_MAP_SQL),
    ("competency_coverage_by_role", graph.COMPETENCY_COVERAGE_BY_ROLE_SQL),
    ("eligibility_audit", graph.ELIGIBILITY_AUDIT_SQL),
    ("skill_unlocks", graph.SKILL_UNLOCKS_SQL),
]


def test_thousands_of_targets(spark):
    """Each of 3,000 competencies needs its own item; one needs nothing."""
    n = 3000
    knowledge = spark.range(1, n + 1).selectExpr("id AS knowledge_id", "'k' AS knowledge_name")
    comps = spark.range(1, n + 2).selectExpr("id AS competency_id", "'c' AS competency_name")
    ck = spark.range(1, n + 1).selectExpr("id AS competency_id", "id AS knowledge_id")
    skills = spark.createDataFrame([(1, "a", 1), (1, "a", 2), (2, "b", None)],
                                   "employee_id bigint, full_name string, knowledge_id bigint")
    assert sorted(spark_rows(graph.granted_competencies(skills, knowledge, comps, ck))) == [
        (1, 1), (1, 2), (1, n + 1), (2, n + 1)]
    gaps = graph.knowledge_gaps(skills, knowledge, comps, ck)
    assert gaps.count() == 2 * (n + 1)
    assert gaps.filter("attainable").count() == 4


def test_begun_competencies(spark, case):
    skills, knowledge, comps, ck, _, _ = case
    begun = {(e, c): m for e, c, m in spark_rows(graph.begun_competencies(skills, knowledge, comps, ck))}
    for (employee, competency), missing in begun.items():
        required, held = set(COMP_KNOWLEDGE[competency]), set(SKILLS.get(employee, {1}))
        assert required & held and missing == sorted(required - held) != []


def test_registry_shortcuts_equal_the_general_triple_queries(spark, sf_dir):
    t = jobs._registry_triples(spark, sf_dir)
    from martlet.sources.tables import Tables

    tb = Tables(spark, sf_dir)
    tables = {n: getattr(tb, n) for n in ("owners", "properties", "deals", "price_history")}
    for cls in (triples.OWNER, triples.PROPERTY, triples.DEAL, triples.PRICE_RECORD, "Нет"):
        assert sorted(spark_rows(triples.class_members(t, cls))) == \
            sorted(spark_rows(triples.registry_class_members(tables, cls)))
    assert sorted(spark_rows(triples.class_graph(t))) == sorted(spark_rows(
        triples.registry_class_graph(tb.owners, tb.properties, tb.deals, tb.price_history)))
