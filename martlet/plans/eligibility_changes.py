"""Who gains or loses which role through edits to requirements and skills.

Only what an edit can reach is derived again: roles that ask for something
else now, for all employees, and the other roles for employees whose skills
were edited.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.plans.graph import edit_rows, eligibility_audit, open_roles
from martlet.sources.store import written

LINK = ["employee_id", "role_id"]


def _ids(column: str, *rows: DataFrame | None) -> DataFrame | None:
    """Distinct ids named in any of the given edits, or nothing without an edit."""
    named = [r.select(column) for r in rows if r is not None]
    return reduce(DataFrame.union, named).dropna().distinct() if named else None


def _with_ids(table: DataFrame, column: str, ids: DataFrame | None, kept: bool = True) -> DataFrame:
    if ids is None:
        return table.limit(0) if kept else table
    return table.join(ids, column, "left_semi" if kept else "left_anti")


def open_role_changes(skills: DataFrame, knowledge: DataFrame, competencies: DataFrame,
                      competency_knowledge: DataFrame, roles: DataFrame, role_competency: DataFrame, *,
                      add_competency_knowledge=None, remove_competency_knowledge=None,
                      add_role_competency=None, remove_role_competency=None,
                      add_skills=None, remove_skills=None) -> DataFrame:
    """Employee and role pairs that are open only before the edits, or only after them.

    ``change`` is ``lost`` or ``gained``; ``missing_competencies`` are those
    that a lost role requires and the employee lacks now.
    """
    edited_ck = edit_rows(competency_knowledge, add_competency_knowledge, remove_competency_knowledge)
    edited_rc = edit_rows(role_competency, add_role_competency, remove_role_competency)
    edited_skills = edit_rows(skills, add_skills, remove_skills)
    people = _ids("employee_id", add_skills, remove_skills)
    competency_ids = _ids("competency_id", add_competency_knowledge, remove_competency_knowledge)
    asking = None if competency_ids is None else role_competency.unionByName(edited_rc).join(
        competency_ids, "competency_id", "left_semi")
    role_ids = _ids("role_id", add_role_competency, remove_role_competency, asking)

    def derive(own_skills: DataFrame, own_ck: DataFrame, own_rc: DataFrame) -> DataFrame:
        needed = _with_ids(own_rc, "role_id", role_ids)
        competency = needed.select("competency_id").distinct()
        for_all = open_roles(own_skills, knowledge, _with_ids(competencies, "competency_id", competency),
                             _with_ids(own_ck, "competency_id", competency), _with_ids(roles, "role_id", role_ids), needed)
        return written(for_all.unionByName(open_roles(
            _with_ids(own_skills, "employee_id", people), knowledge, competencies, own_ck,
            _with_ids(roles, "role_id", role_ids, kept=False), own_rc)), "open-roles")

    before = derive(skills, competency_knowledge, role_competency)
    after = derive(edited_skills, edited_ck, edited_rc)
    lost = written(before.join(after, LINK, "left_anti"), "lost-roles")
    missing = eligibility_audit(lost, edited_skills, knowledge, competencies, edited_ck, edited_rc)
    none = F.array().cast("array<bigint>")
    return lost.join(missing, LINK, "left").select(
        *LINK, F.lit("lost").alias("change"), F.coalesce("missing_competencies", none).alias("missing_competencies")
    ).unionByName(after.join(before, LINK, "left_anti").select(
        *LINK, F.lit("gained").alias("change"), none.alias("missing_competencies")))


def apply_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Stored open roles without the lost ones and with the gained ones."""
    gained = changes.where("change = 'gained'").select(*LINK)
    return stored.join(changes.select(*LINK), LINK, "left_anti").unionByName(gained)
