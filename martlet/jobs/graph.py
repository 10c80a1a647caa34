"""Skills-graph and registry-triple jobs: ``job(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlet.plans import eligibility_changes as eligibility
from martlet.plans import graph, triples
from martlet.session import run_folder
from martlet.sources.buckets import BucketedTable
from martlet.sources.store import written
from martlet.sources.tables import Tables


def _graph_tables(spark: SparkSession, data_dir: str):
    t = Tables(spark, data_dir)
    return (t.employee_skills, t.knowledge, t.competencies, t.competency_knowledge,
            t.roles, t.role_competency)


def graph_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return graph.graph_nodes(t.knowledge, t.competencies, t.roles)


def requirement_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return graph.requirement_edges(t.competency_knowledge, t.role_competency,
                                   t.knowledge, t.competencies, t.roles)


def employee_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return graph.employee_profiles(t.employee_skills, t.knowledge)


def inferred_competencies(spark: SparkSession, data_dir: str) -> DataFrame:
    skills, knowledge, competencies, ck, _, _ = _graph_tables(spark, data_dir)
    return graph.granted_competencies(skills, knowledge, competencies, ck)


def eligible_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.open_roles(*_graph_tables(spark, data_dir))


def eligibility_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the stored eligibility links against today's requirements and skills."""
    skills, knowledge, competencies, ck, _, rc = _graph_tables(spark, data_dir)
    return graph.eligibility_audit(Tables(spark, data_dir).employee_roles, skills, knowledge,
                                   competencies, ck, rc)


def begun_competencies(spark: SparkSession, data_dir: str) -> DataFrame:
    skills, knowledge, competencies, ck, _, _ = _graph_tables(spark, data_dir)
    return graph.begun_competencies(skills, knowledge, competencies, ck)


def skill_unlocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.skill_unlocks(*_graph_tables(spark, data_dir))


def knowledge_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    skills, knowledge, competencies, ck, _, _ = _graph_tables(spark, data_dir)
    return graph.knowledge_gaps(skills, knowledge, competencies, ck)


def competency_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.competency_gaps(*_graph_tables(spark, data_dir))


def requirement_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return graph.requirement_lists(t.knowledge, t.competencies, t.roles,
                                   t.competency_knowledge, t.role_competency)


def employee_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.employee_map(*_graph_tables(spark, data_dir))


def role_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.role_readiness(*_graph_tables(spark, data_dir))


def knowledge_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return graph.knowledge_demand(t.knowledge, t.competency_knowledge, t.employee_skills)


def planned_edits(spark: SparkSession, knowledge: DataFrame) -> dict[str, DataFrame]:
    """A planned change to look at before it is made: two roles ask for one
    more competency, one employee learns two items, and two people join, one
    with most of the first topic and one who knows everything."""
    learned = [(5, None, 1), (5, None, 4)] + [(-1, "new employee 1", k) for k in (1, 2, 3, 4, 5, 6, 7, 9)]
    return {
        "add_role_competency": spark.createDataFrame([(4, 4), (2, 1)], "role_id bigint, competency_id bigint"),
        "add_skills": spark.createDataFrame(
            learned, "employee_id bigint, full_name string, knowledge_id bigint").unionByName(
            graph.all_skills_rows(knowledge, -2, "new employee 2")),
    }


def eligibility_recompute(spark: SparkSession, data_dir: str, **edits) -> DataFrame:
    """Open roles after edits (DataFrames of edge or skill rows), the planned ones by default."""
    tables = _graph_tables(spark, data_dir)
    return graph.recompute_eligibility(*tables, **(edits or planned_edits(spark, tables[1])))


def update_open_roles(store: BucketedTable, tables: tuple, edits: dict[str, DataFrame]) -> DataFrame:
    """Bring stored open roles up to date after edits, and return what changed.

    Rows of employees whom the edits don't affect are not written again.
    """
    changes = written(eligibility.open_role_changes(*tables, **edits), "role-changes")
    store.merge(changes, eligibility.apply_changes)
    return changes


def eligibility_changes(spark: SparkSession, data_dir: str, **edits) -> DataFrame:
    """Roles won and lost through edits, by default the planned ones."""
    tables = _graph_tables(spark, data_dir)
    open_now = graph.open_roles(*tables)
    store = BucketedTable(spark, run_folder(spark, "open_roles"), open_now.schema, ["employee_id"])
    store.merge(open_now, lambda stored, incoming: incoming)
    return update_open_roles(store, tables, edits or planned_edits(spark, tables[1]))


def _registry_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return triples.registry_triples(t.owners, t.properties, t.deals, t.price_history)


def real_estate_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    return _registry_triples(spark, data_dir)


def class_members(spark: SparkSession, data_dir: str,
                  cls: str = triples.PROPERTY) -> DataFrame:
    t = Tables(spark, data_dir)
    tables = {n: getattr(t, n) for n in ("owners", "properties", "deals", "price_history")}
    return triples.registry_class_members(tables, cls)


def class_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return triples.registry_class_graph(t.owners, t.properties, t.deals, t.price_history)


def competency_coverage_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.competency_coverage_by_role(*_graph_tables(spark, data_dir))
