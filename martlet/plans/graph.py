"""Skills graph: who holds which knowledge, which competencies that grants,
and which roles those open, over edge tables.

Nodes are ``knowledge``, ``competencies`` and ``roles``; requirements are
the edge tables ``competency_knowledge`` and ``role_competency``; employees
hold knowledge through ``employee_skills``. The rules apply once, in order:

* an employee holds a knowledge id when some row lists it and it exists;
* a competency is granted when every knowledge item it requires is held
  (a competency requiring nothing is granted to everyone);
* a role is open when every competency it requires is granted (a role
  requiring nothing is open to everyone).

Both steps are relational division (``operators.containment``): a join on
the required item, a count per (employee, target) and a comparison with the
requirement count. Repeated edges and skill rows count once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.operators.containment import earned_targets, free_targets, met_targets
from martlet.operators.quality import DataQualityError
from martlet.session import shared_dir

COMPETENCY_EDGE = "competency_requires_knowledge"
ROLE_EDGE = "role_requires_competency"


def graph_nodes(knowledge: DataFrame, competencies: DataFrame, roles: DataFrame) -> DataFrame:
    """One typed, labelled node per knowledge item, competency and role."""
    def nodes(df, cls, id_col, name_col):
        return df.select(F.lit(cls).alias("node_class"), F.col(id_col).alias("node_id"),
                         F.col(name_col).alias("label"))
    return (nodes(knowledge, "knowledge", "knowledge_id", "knowledge_name")
            .unionByName(nodes(competencies, "competency", "competency_id", "competency_name"))
            .unionByName(nodes(roles, "role", "role_id", "role_name")))


def requirement_edges(competency_knowledge: DataFrame, role_competency: DataFrame,
                      knowledge: DataFrame, competencies: DataFrame,
                      roles: DataFrame, strict: bool = True) -> DataFrame:
    """Distinct requirement edges; with ``strict`` the job fails when an edge
    names a node that does not exist."""
    ck = competency_knowledge.select(
        F.lit(COMPETENCY_EDGE).alias("edge_class"),
        F.col("competency_id").alias("source_id"),
        F.col("knowledge_id").alias("target_id")).distinct()
    rc = role_competency.select(
        F.lit(ROLE_EDGE).alias("edge_class"),
        F.col("role_id").alias("source_id"),
        F.col("competency_id").alias("target_id")).distinct()
    if strict:
        checks = [
            (ck, "source_id", competencies, "competency_id"),
            (ck, "target_id", knowledge, "knowledge_id"),
            (rc, "source_id", roles, "role_id"),
            (rc, "target_id", competencies, "competency_id"),
        ]
        dangling = reduce(DataFrame.unionByName, [
            edges.join(nodes.select(F.col(node_col).alias(col)), col, "left_anti")
            .select("edge_class", "source_id", "target_id")
            for edges, col, nodes, node_col in checks])
        if dangling.limit(1).count() > 0:
            raise DataQualityError("a requirement edge names a missing node")
    return ck.unionByName(rc)


def employees(skills: DataFrame) -> DataFrame:
    """Distinct employee ids listed in the skills table."""
    return skills.select("employee_id").distinct()


def held_knowledge(skills: DataFrame, knowledge: DataFrame) -> DataFrame:
    """Distinct (employee_id, knowledge_id) for existing knowledge ids."""
    known = knowledge.select("knowledge_id").distinct()
    return (skills.filter(F.col("knowledge_id").isNotNull())
            .select("employee_id", "knowledge_id").distinct()
            .join(known, "knowledge_id", "left_semi"))


def employee_profiles(skills: DataFrame, knowledge: DataFrame) -> DataFrame:
    """Each employee with the smallest listed name and sorted held ids."""
    known = knowledge.select("knowledge_id", F.lit(True).alias("_known")).distinct()
    rows = skills.join(known, "knowledge_id", "left")
    return rows.groupBy("employee_id").agg(
        F.min("full_name").alias("full_name"),
        F.array_sort(F.collect_set(F.when(F.col("_known"), F.col("knowledge_id"))))
        .alias("knowledge_ids"))


def granted_competencies(skills: DataFrame, knowledge: DataFrame, competencies: DataFrame,
                         competency_knowledge: DataFrame) -> DataFrame:
    """(employee_id, competency_id) for every competency an employee has."""
    return met_targets(held_knowledge(skills, knowledge), competency_knowledge,
                       employees(skills), competencies.select("competency_id"),
                       "employee_id", "competency_id", "knowledge_id")


def _earned_competencies(skills: DataFrame, knowledge: DataFrame, competencies: DataFrame,
                         competency_knowledge: DataFrame) -> DataFrame:
    """(employee_id, competency_id) for granted competencies that require something."""
    return earned_targets(held_knowledge(skills, knowledge), competency_knowledge, competencies,
                          "employee_id", "competency_id", "knowledge_id")


def _needed_competencies(role_competency: DataFrame, competencies: DataFrame,
                         competency_knowledge: DataFrame) -> DataFrame:
    """Distinct (role_id, competency_id) without competencies that everyone has."""
    free = free_targets(competency_knowledge, competencies, "competency_id")
    return role_competency.select("role_id", "competency_id").distinct().join(
        free, "competency_id", "left_anti")


def open_roles(skills: DataFrame, knowledge: DataFrame, competencies: DataFrame,
               competency_knowledge: DataFrame, roles: DataFrame,
               role_competency: DataFrame) -> DataFrame:
    """(employee_id, role_id) for every role an employee qualifies for."""
    return met_targets(
        _earned_competencies(skills, knowledge, competencies, competency_knowledge),
        _needed_competencies(role_competency, competencies, competency_knowledge),
        employees(skills), roles.select("role_id"), "employee_id", "role_id", "competency_id")


def eligibility_audit(stored_links: DataFrame, skills: DataFrame, knowledge: DataFrame,
                      competencies: DataFrame, competency_knowledge: DataFrame,
                      role_competency: DataFrame) -> DataFrame:
    """Stored (employee, role) links that no longer hold, each with the
    competencies its role requires and the employee lacks."""
    links = stored_links.select("employee_id", "role_id").dropna().distinct()
    missing = (links.join(_needed_competencies(role_competency, competencies, competency_knowledge), "role_id")
               .join(_earned_competencies(skills, knowledge, competencies, competency_knowledge),
                     ["employee_id", "competency_id"], "left_anti"))
    return missing.groupBy("employee_id", "role_id").agg(
        F.array_sort(F.collect_set("competency_id")).alias("missing_competencies"))


def _requirement_sets(edges: DataFrame, target: str, item: str) -> DataFrame:
    return edges.groupBy(target).agg(F.collect_set(item).alias("_req"))


def _gaps(subjects_with_held: DataFrame, targets: DataFrame, edges: DataFrame, subject: str,
          target: str, item: str, flag: str, missing: str) -> DataFrame:
    """Every subject against every target: what is missing and whether none is.

    The result has a row for each such pair, so the plan joins them all.
    """
    required = targets.select(target).distinct().join(_requirement_sets(edges, target, item), target, "left")
    gap = F.array_sort(F.array_except(F.coalesce("_req", F.array().cast("array<bigint>")), F.col("_held")))
    return (subjects_with_held.join(required)
            .select(subject, target, gap.alias(missing))
            .select(subject, target, (F.size(missing) == 0).alias(flag), missing))


def begun_competencies(skills: DataFrame, knowledge: DataFrame, competencies: DataFrame,
                       competency_knowledge: DataFrame) -> DataFrame:
    """Competencies an employee has begun but not finished, and what is missing.

    Begun means that at least one required knowledge item is held, so the
    result grows with what employees know, not with all pairs.
    """
    req = competency_knowledge.select("competency_id", "knowledge_id").distinct().join(
        competencies.select("competency_id"), "competency_id", "left_semi")
    begun = (held_knowledge(skills, knowledge).join(req, "knowledge_id")
             .groupBy("employee_id", "competency_id").agg(F.collect_set("knowledge_id").alias("_held")))
    missing = F.array_sort(F.array_except("_req", "_held"))
    return (begun.join(_requirement_sets(req, "competency_id", "knowledge_id"), "competency_id")
            .select("employee_id", "competency_id", missing.alias("missing_knowledge"))
            .filter(F.size("missing_knowledge") > 0))


def skill_unlocks(skills: DataFrame, knowledge: DataFrame, competencies: DataFrame,
                  competency_knowledge: DataFrame, roles: DataFrame,
                  role_competency: DataFrame) -> DataFrame:
    """Single knowledge items that would at once give an employee competencies.

    A competency is one step away when all but one of its items are held. The
    missing item is what is left of the required ids combined by exclusive or,
    once the held ones are taken out in the same way.
    """
    held = held_knowledge(skills, knowledge)
    req = competency_knowledge.select("competency_id", "knowledge_id").distinct().join(
        competencies.select("competency_id"), "competency_id", "left_semi")
    need = req.groupBy("competency_id").agg(F.count(F.lit(1)).alias("_need"), F.bit_xor("knowledge_id").alias("_all"))
    got = (held.join(req, "knowledge_id").groupBy("employee_id", "competency_id")
           .agg(F.count(F.lit(1)).alias("_got"), F.bit_xor("knowledge_id").alias("_some")))
    near = (got.join(need, "competency_id").filter(F.col("_got") == F.col("_need") - 1)
            .select("employee_id", "competency_id", F.col("_all").bitwiseXOR(F.col("_some")).alias("knowledge_id")))
    # Nobody has begun a competency of one item without having it.
    single = need.filter("_need = 1").select("competency_id", F.col("_all").alias("knowledge_id"))
    first = employees(skills).join(single).join(held, ["employee_id", "knowledge_id"], "left_anti")
    gains = near.unionByName(first).join(knowledge.select("knowledge_id"), "knowledge_id", "left_semi")

    needed = _needed_competencies(role_competency, competencies, competency_knowledge).join(
        roles.select("role_id"), "role_id", "left_semi")
    earned = _earned_competencies(skills, knowledge, competencies, competency_knowledge)
    have = earned.join(needed, "competency_id").groupBy("employee_id", "role_id").agg(
        F.count(F.lit(1)).alias("_have"))
    opened = (gains.join(needed, "competency_id").groupBy("employee_id", "knowledge_id", "role_id")
              .agg(F.count(F.lit(1)).alias("_more"))
              .join(needed.groupBy("role_id").agg(F.count(F.lit(1)).alias("_need")), "role_id")
              .join(have, ["employee_id", "role_id"], "left")
              .filter(F.col("_more") + F.coalesce("_have", F.lit(0)) == F.col("_need"))
              .groupBy("employee_id", "knowledge_id").agg(F.count(F.lit(1)).alias("new_roles")))
    return (gains.groupBy("employee_id", "knowledge_id").agg(F.count(F.lit(1)).alias("new_competencies"))
            .join(opened, ["employee_id", "knowledge_id"], "left")
            .select("employee_id", "knowledge_id", "new_competencies",
                    F.coalesce("new_roles", F.lit(0)).cast("bigint").alias("new_roles")))


def knowledge_gaps(skills: DataFrame, knowledge: DataFrame, competencies: DataFrame,
                   competency_knowledge: DataFrame) -> DataFrame:
    """For every employee and competency: attainable, and the missing knowledge."""
    held = employee_profiles(skills, knowledge).select(
        "employee_id", F.col("knowledge_ids").alias("_held"))
    return _gaps(held, competencies, competency_knowledge, "employee_id", "competency_id",
                 "knowledge_id", "attainable", "missing_knowledge")


def _granted_sets(skills, knowledge, competencies, competency_knowledge) -> DataFrame:
    granted = granted_competencies(skills, knowledge, competencies, competency_knowledge)
    sets = granted.groupBy("employee_id").agg(
        F.collect_set("competency_id").alias("_held"))
    return (employees(skills).join(sets, "employee_id", "left")
            .select("employee_id", F.coalesce("_held", F.array().cast("array<bigint>"))
                    .alias("_held")))


def competency_gaps(skills: DataFrame, knowledge: DataFrame, competencies: DataFrame,
                    competency_knowledge: DataFrame, roles: DataFrame,
                    role_competency: DataFrame) -> DataFrame:
    """For every employee and role: eligible, and the missing competencies."""
    held = _granted_sets(skills, knowledge, competencies, competency_knowledge)
    return _gaps(held, roles, role_competency, "employee_id", "role_id", "competency_id",
                 "eligible", "missing_competencies")


def role_readiness(skills: DataFrame, knowledge: DataFrame, competencies: DataFrame,
                   competency_knowledge: DataFrame, roles: DataFrame,
                   role_competency: DataFrame) -> DataFrame:
    """Per role: employees who qualify and employees one competency short.

    Only (employee, role) pairs sharing at least one granted competency are
    ever formed; employees with none of a role's competencies are counted
    from the employee total.
    """
    granted = granted_competencies(skills, knowledge, competencies, competency_knowledge)
    req = role_competency.select("role_id", "competency_id").distinct()
    need = req.groupBy("role_id").agg(F.count(F.lit(1)).alias("_need"))
    matched = (granted.join(req, "competency_id")
               .groupBy("employee_id", "role_id").agg(F.count(F.lit(1)).alias("_got")))
    per_role = (matched.join(need, "role_id")
                .groupBy("role_id", "_need").agg(
                    F.count_if(F.col("_got") == F.col("_need")).alias("_full"),
                    F.count_if(F.col("_got") == F.col("_need") - 1).alias("_short"),
                    F.count(F.lit(1)).alias("_touched")))
    total = employees(skills).count()
    out = (roles.select("role_id").distinct()
           .join(need, "role_id", "left")
           .join(per_role.drop("_need"), "role_id", "left"))
    need_c = F.coalesce(F.col("_need"), F.lit(0))
    full = F.coalesce(F.col("_full"), F.lit(0))
    short = F.coalesce(F.col("_short"), F.lit(0))
    touched = F.coalesce(F.col("_touched"), F.lit(0))
    untouched = F.lit(total) - touched
    return out.select(
        "role_id",
        F.when(need_c == 0, F.lit(total)).otherwise(full).cast("long").alias("eligible_employees"),
        F.when(need_c == 0, F.lit(0))
        .when(need_c == 1, short + untouched)
        .otherwise(short).cast("long").alias("one_short"))


def knowledge_demand(knowledge: DataFrame, competency_knowledge: DataFrame,
                     skills: DataFrame) -> DataFrame:
    """Per knowledge item: competencies requiring it and employees listing it."""
    required = competency_knowledge.groupBy("knowledge_id").agg(
        F.count_distinct("competency_id").alias("required_by"))
    holders = (skills.filter(F.col("knowledge_id").isNotNull())
               .groupBy("knowledge_id").agg(F.count_distinct("employee_id").alias("holders")))
    return (knowledge.select("knowledge_id", "knowledge_name")
            .join(required, "knowledge_id", "left")
            .join(holders, "knowledge_id", "left")
            .select("knowledge_id", "knowledge_name",
                    F.coalesce("required_by", F.lit(0)).cast("long").alias("required_by"),
                    F.coalesce("holders", F.lit(0)).cast("long").alias("holders")))


def requirement_lists(knowledge: DataFrame, competencies: DataFrame, roles: DataFrame,
                      competency_knowledge: DataFrame,
                      role_competency: DataFrame) -> DataFrame:
    """Named requirements of every competency and role, sorted, empty if none."""
    def lists(targets, target, tname, edges, nodes, item, iname, cls):
        names = (edges.select(target, item).distinct()
                 .join(nodes.select(item, iname), item)
                 .groupBy(target).agg(F.array_sort(F.collect_list(iname)).alias("_names")))
        return targets.join(names, target, "left").select(
            F.lit(cls).alias("target_class"), F.col(target).alias("target_id"),
            F.col(tname).alias("target_name"),
            F.coalesce("_names", F.array().cast("array<string>")).alias("required_names"))
    return (lists(competencies, "competency_id", "competency_name", competency_knowledge,
                  knowledge, "knowledge_id", "knowledge_name", "competency")
            .unionByName(lists(roles, "role_id", "role_name", role_competency,
                               competencies, "competency_id", "competency_name", "role")))


def employee_map(skills: DataFrame, knowledge: DataFrame, competencies: DataFrame,
                 competency_knowledge: DataFrame, roles: DataFrame,
                 role_competency: DataFrame) -> DataFrame:
    """Per employee: held knowledge, granted competencies and open roles."""
    profiles = employee_profiles(skills, knowledge).select("employee_id", "knowledge_ids")
    shared_dir(skills.sparkSession)
    # Read by the competency lists and by the roles they open.
    granted = granted_competencies(skills, knowledge, competencies, competency_knowledge).checkpoint()
    opened = met_targets(granted, role_competency, employees(skills),
                         roles.select("role_id"), "employee_id", "role_id", "competency_id")
    comps = granted.groupBy("employee_id").agg(
        F.array_sort(F.collect_set("competency_id")).alias("competency_ids"))
    rls = opened.groupBy("employee_id").agg(
        F.array_sort(F.collect_set("role_id")).alias("role_ids"))
    empty = F.array().cast("array<bigint>")
    return (profiles.join(comps, "employee_id", "left").join(rls, "employee_id", "left")
            .select("employee_id", "knowledge_ids",
                    F.coalesce("competency_ids", empty).alias("competency_ids"),
                    F.coalesce("role_ids", empty).alias("role_ids")))


def edit_rows(table: DataFrame, added: DataFrame | None = None,
              removed: DataFrame | None = None) -> DataFrame:
    """Additions first, then removals; a removal deletes every equal row
    (nulls compare equal)."""
    if added is not None:
        table = table.unionByName(added.select(*table.columns))
    if removed is not None:
        rem = removed.select(*[F.col(c).alias(f"_rm_{c}") for c in table.columns]).distinct()
        cond = reduce(lambda a, b: a & b,
                      [F.col(c).eqNullSafe(F.col(f"_rm_{c}")) for c in table.columns])
        table = table.join(rem, cond, "left_anti")
    return table


def all_skills_rows(knowledge: DataFrame, employee_id: int, full_name: str) -> DataFrame:
    """Skill rows giving one employee every knowledge item."""
    return knowledge.select(F.lit(employee_id).cast("long").alias("employee_id"),
                            F.lit(full_name).alias("full_name"), "knowledge_id")


def recompute_eligibility(skills: DataFrame, knowledge: DataFrame, competencies: DataFrame,
                          competency_knowledge: DataFrame, roles: DataFrame,
                          role_competency: DataFrame, *,
                          add_competency_knowledge=None, remove_competency_knowledge=None,
                          add_role_competency=None, remove_role_competency=None,
                          add_skills=None, remove_skills=None) -> DataFrame:
    """Apply edits to requirements and skills, then derive open roles from
    scratch, so links that no longer hold are dropped."""
    ck = edit_rows(competency_knowledge, add_competency_knowledge,
                      remove_competency_knowledge)
    rc = edit_rows(role_competency, add_role_competency, remove_role_competency)
    sk = edit_rows(skills, add_skills, remove_skills)
    return open_roles(sk, knowledge, competencies, ck, roles, rc)


# DuckDB statements stating the same results over the same tables.

_GRANTED_CTES = """
emp AS (SELECT DISTINCT employee_id FROM employee_skills),
held AS (SELECT DISTINCT s.employee_id, s.knowledge_id
         FROM employee_skills s JOIN knowledge k ON s.knowledge_id = k.knowledge_id),
req AS (SELECT DISTINCT competency_id, knowledge_id FROM competency_knowledge
        WHERE competency_id IN (SELECT competency_id FROM competencies)),
need AS (SELECT competency_id, count(*) AS n FROM req GROUP BY competency_id),
got AS (SELECT h.employee_id, r.competency_id, count(*) AS g
        FROM held h JOIN req r ON h.knowledge_id = r.knowledge_id GROUP BY 1, 2),
granted AS (
  SELECT got.employee_id, got.competency_id FROM got JOIN need USING (competency_id)
  WHERE g = n
  UNION
  SELECT e.employee_id, c.competency_id FROM emp e, competencies c
  WHERE c.competency_id NOT IN (SELECT competency_id FROM need))"""

INFERRED_COMPETENCIES_SQL = f"WITH {_GRANTED_CTES} SELECT * FROM granted"

_OPEN_CTES = _GRANTED_CTES + """,
rreq AS (SELECT DISTINCT role_id, competency_id FROM role_competency
         WHERE role_id IN (SELECT role_id FROM roles)),
rneed AS (SELECT role_id, count(*) AS n FROM rreq GROUP BY role_id),
rgot AS (SELECT g.employee_id, r.role_id, count(*) AS m
         FROM granted g JOIN rreq r ON g.competency_id = r.competency_id GROUP BY 1, 2),
opened AS (
  SELECT rgot.employee_id, rgot.role_id FROM rgot JOIN rneed USING (role_id) WHERE m = n
  UNION
  SELECT e.employee_id, r.role_id FROM emp e, roles r
  WHERE r.role_id NOT IN (SELECT role_id FROM rneed))"""

ELIGIBLE_ROLES_SQL = f"WITH {_OPEN_CTES} SELECT * FROM opened"

ROLE_READINESS_SQL = f"""
WITH {_OPEN_CTES},
missing AS (
  SELECT e.employee_id, r.role_id,
         (SELECT count(*) FROM rreq x WHERE x.role_id = r.role_id
          AND NOT EXISTS (SELECT 1 FROM granted g WHERE g.employee_id = e.employee_id
                          AND g.competency_id = x.competency_id)) AS miss
  FROM emp e, roles r)
SELECT role_id, CAST(count(*) FILTER (WHERE miss = 0) AS BIGINT) AS eligible_employees,
       CAST(count(*) FILTER (WHERE miss = 1) AS BIGINT) AS one_short
FROM missing GROUP BY role_id
"""

EMPLOYEE_PROFILES_SQL = """
SELECT s.employee_id, min(s.full_name) AS full_name,
       coalesce(list_sort(list(DISTINCT k.knowledge_id)
                          FILTER (WHERE k.knowledge_id IS NOT NULL)), []) AS knowledge_ids
FROM employee_skills s LEFT JOIN knowledge k ON s.knowledge_id = k.knowledge_id
GROUP BY s.employee_id
"""

KNOWLEDGE_DEMAND_SQL = """
SELECT k.knowledge_id, k.knowledge_name,
  CAST((SELECT count(DISTINCT competency_id) FROM competency_knowledge c
        WHERE c.knowledge_id = k.knowledge_id) AS BIGINT) AS required_by,
  CAST((SELECT count(DISTINCT employee_id) FROM employee_skills s
        WHERE s.knowledge_id = k.knowledge_id) AS BIGINT) AS holders
FROM knowledge k
"""

GRAPH_NODES_SQL = """
SELECT 'knowledge' AS node_class, knowledge_id AS node_id, knowledge_name AS label FROM knowledge
UNION ALL SELECT 'competency', competency_id, competency_name FROM competencies
UNION ALL SELECT 'role', role_id, role_name FROM roles
"""

REQUIREMENT_EDGES_SQL = """
SELECT DISTINCT 'competency_requires_knowledge' AS edge_class, competency_id AS source_id,
       knowledge_id AS target_id FROM competency_knowledge
UNION
SELECT DISTINCT 'role_requires_competency', role_id, competency_id FROM role_competency
"""

REQUIREMENT_LISTS_SQL = """
WITH cn AS (
  SELECT e.competency_id AS t, list_sort(list(k.knowledge_name)) AS names
  FROM (SELECT DISTINCT competency_id, knowledge_id FROM competency_knowledge) e
  JOIN knowledge k ON e.knowledge_id = k.knowledge_id GROUP BY 1),
rn AS (
  SELECT e.role_id AS t, list_sort(list(c.competency_name)) AS names
  FROM (SELECT DISTINCT role_id, competency_id FROM role_competency) e
  JOIN competencies c ON e.competency_id = c.competency_id GROUP BY 1)
SELECT 'competency' AS target_class, c.competency_id AS target_id,
       c.competency_name AS target_name, coalesce(cn.names, []) AS required_names
FROM competencies c LEFT JOIN cn ON c.competency_id = cn.t
UNION ALL
SELECT 'role', r.role_id, r.role_name, coalesce(rn.names, [])
FROM roles r LEFT JOIN rn ON r.role_id = rn.t
"""

KNOWLEDGE_GAPS_SQL = """
WITH emp AS (SELECT DISTINCT employee_id FROM employee_skills),
held AS (SELECT s.employee_id, list(DISTINCT s.knowledge_id) AS ks
         FROM employee_skills s JOIN knowledge k ON s.knowledge_id = k.knowledge_id
         GROUP BY s.employee_id),
req AS (SELECT competency_id, list(DISTINCT knowledge_id) AS ks
        FROM competency_knowledge GROUP BY competency_id),
pairs AS (
  SELECT e.employee_id, c.competency_id,
         list_sort(list_filter(coalesce(req.ks, []),
                               lambda x: NOT list_contains(coalesce(held.ks, []), x))) AS miss
  FROM emp e CROSS JOIN competencies c
  LEFT JOIN held ON held.employee_id = e.employee_id
  LEFT JOIN req ON req.competency_id = c.competency_id)
SELECT employee_id, competency_id, len(miss) = 0 AS attainable, miss AS missing_knowledge
FROM pairs
"""

COMPETENCY_GAPS_SQL = f"""
WITH {_GRANTED_CTES},
gset AS (SELECT employee_id, list(DISTINCT competency_id) AS cs FROM granted
         GROUP BY employee_id),
rlist AS (SELECT role_id, list(DISTINCT competency_id) AS cs FROM role_competency
          GROUP BY role_id),
pairs AS (
  SELECT e.employee_id, r.role_id,
         list_sort(list_filter(coalesce(rlist.cs, []),
                               lambda x: NOT list_contains(coalesce(gset.cs, []), x))) AS miss
  FROM emp e CROSS JOIN roles r
  LEFT JOIN gset ON gset.employee_id = e.employee_id
  LEFT JOIN rlist ON rlist.role_id = r.role_id)
SELECT employee_id, role_id, len(miss) = 0 AS eligible, miss AS missing_competencies
FROM pairs
"""

EMPLOYEE_MAP_SQL = f"""
WITH {_OPEN_CTES},
hk AS (SELECT employee_id, list_sort(list(DISTINCT knowledge_id)) AS ks FROM held
       GROUP BY employee_id),
gc AS (SELECT employee_id, list_sort(list(DISTINCT competency_id)) AS cs FROM granted
       GROUP BY employee_id),
orl AS (SELECT employee_id, list_sort(list(DISTINCT role_id)) AS rs FROM opened
        GROUP BY employee_id)
SELECT e.employee_id, coalesce(hk.ks, []) AS knowledge_ids,
       coalesce(gc.cs, []) AS competency_ids, coalesce(orl.rs, []) AS role_ids
FROM emp e LEFT JOIN hk ON hk.employee_id = e.employee_id
LEFT JOIN gc ON gc.employee_id = e.employee_id
LEFT JOIN orl ON orl.employee_id = e.employee_id
"""


def competency_coverage_by_role(skills: DataFrame, knowledge: DataFrame,
                                competencies: DataFrame, competency_knowledge: DataFrame,
                                roles: DataFrame, role_competency: DataFrame) -> DataFrame:
    """Per role and required competency: employees granted it and their
    share of all employees, to see which competency most often blocks a role.
    Granted counts are one grouped count; the employee total is a scalar."""
    granted = granted_competencies(skills, knowledge, competencies, competency_knowledge)
    holders = granted.groupBy("competency_id").agg(F.count(F.lit(1)).alias("granted_employees"))
    total = employees(skills).count()
    req = (role_competency.select("role_id", "competency_id").distinct()
           .join(roles.select("role_id"), "role_id", "left_semi"))
    return req.join(holders, "competency_id", "left").select(
        "role_id", "competency_id",
        F.coalesce("granted_employees", F.lit(0)).cast("long").alias("granted_employees"),
        (F.coalesce("granted_employees", F.lit(0)) / F.lit(total) if total
         else F.lit(None).cast("double")).alias("share"))


COMPETENCY_COVERAGE_BY_ROLE_SQL = f"""
WITH {_GRANTED_CTES},
h AS (SELECT competency_id, count(*) AS n FROM granted GROUP BY competency_id),
r AS (SELECT DISTINCT role_id, competency_id FROM role_competency
      WHERE role_id IN (SELECT role_id FROM roles))
SELECT r.role_id, r.competency_id, CAST(coalesce(h.n, 0) AS BIGINT) AS granted_employees,
       coalesce(h.n, 0) / (SELECT count(*) FROM emp) AS share
FROM r LEFT JOIN h ON r.competency_id = h.competency_id
"""

ELIGIBILITY_AUDIT_SQL = f"""
WITH {_GRANTED_CTES},
links AS (SELECT DISTINCT employee_id, role_id FROM employee_roles
          WHERE employee_id IS NOT NULL AND role_id IS NOT NULL),
free AS (SELECT competency_id FROM competencies
         WHERE competency_id NOT IN (SELECT competency_id FROM competency_knowledge))
SELECT l.employee_id, l.role_id, list_sort(list(DISTINCT x.competency_id)) AS missing_competencies
FROM links l JOIN role_competency x USING (role_id)
WHERE x.competency_id NOT IN (SELECT competency_id FROM free)
  AND NOT EXISTS (SELECT 1 FROM granted g WHERE g.employee_id = l.employee_id
                  AND g.competency_id = x.competency_id)
GROUP BY ALL
"""

SKILL_UNLOCKS_SQL = f"""
WITH {_OPEN_CTES},
gains AS (
  SELECT e.employee_id, r.competency_id, min(r.knowledge_id) AS knowledge_id
  FROM emp e, req r LEFT JOIN held h ON h.employee_id = e.employee_id AND h.knowledge_id = r.knowledge_id
  WHERE h.knowledge_id IS NULL GROUP BY ALL HAVING count(*) = 1),
useful AS (SELECT * FROM gains WHERE knowledge_id IN (SELECT knowledge_id FROM knowledge)),
lacks AS (
  SELECT e.employee_id, x.role_id, x.competency_id
  FROM emp e, rreq x LEFT JOIN granted g
    ON g.employee_id = e.employee_id AND g.competency_id = x.competency_id
  WHERE g.competency_id IS NULL),
short AS (SELECT employee_id, role_id, count(*) AS n FROM lacks GROUP BY ALL),
gained AS (
  SELECT u.employee_id, u.knowledge_id, l.role_id, count(*) AS n
  FROM useful u JOIN lacks l USING (employee_id, competency_id) GROUP BY ALL),
opens AS (SELECT employee_id, knowledge_id, count(*) AS r
          FROM gained JOIN short USING (employee_id, role_id, n) GROUP BY ALL),
adds AS (SELECT employee_id, knowledge_id, count(*) AS c FROM useful GROUP BY ALL)
SELECT employee_id, knowledge_id, CAST(c AS BIGINT) AS new_competencies,
       CAST(coalesce(r, 0) AS BIGINT) AS new_roles
FROM adds LEFT JOIN opens USING (employee_id, knowledge_id)
"""
