"""Relational division: which subjects hold every item a target requires.

``holds(subject, item)`` and ``requires(target, item)`` are edge tables. A
target is met by a subject when the subject holds all of the target's
distinct required items; a target with no requirement is met by everyone.

The plan joins holdings to requirements on the item, counts matches per
(subject, target) with a map-side combined aggregate and compares the count
with the target's requirement count. The requirement table is small next to
the holdings, so the join is normally broadcast by the adaptive planner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def free_targets(requires: DataFrame, targets: DataFrame, target: str) -> DataFrame:
    """Distinct targets that require nothing."""
    return targets.select(target).distinct().join(requires.select(target), target, "left_anti")


def earned_targets(holds: DataFrame, requires: DataFrame, targets: DataFrame, subject: str,
                   target: str, item: str) -> DataFrame:
    """Rows ``(subject, target)`` where the subject holds every item of a
    listed target that requires at least one."""
    held = holds.select(subject, item).distinct()
    req = (requires.select(target, item).distinct()
           .join(targets.select(target).distinct(), target, "left_semi"))
    need = req.groupBy(target).agg(F.count(F.lit(1)).alias("_need"))
    matched = (held.join(req, item)
               .groupBy(subject, target).agg(F.count(F.lit(1)).alias("_got")))
    return (matched.join(need, target).filter(F.col("_got") == F.col("_need"))
            .select(subject, target))


def met_targets(holds: DataFrame, requires: DataFrame, subjects: DataFrame,
                targets: DataFrame, subject: str, target: str,
                item: str) -> DataFrame:
    """Rows ``(subject, target)`` where the subject holds every required item.

    ``subjects`` and ``targets`` list the entities (one column each); only
    listed targets are returned, and every listed subject gets each target
    that requires nothing.
    """
    earned = earned_targets(holds, requires, targets, subject, target, item)
    # The result itself holds each of these pairs; there are as many as subjects
    # times the targets without requirements.
    free = subjects.select(subject).distinct().join(free_targets(requires, targets, target))
    return earned.unionByName(free)
