"""Resolve reporting hierarchies of any depth, including cycles, by pointer doubling.

Only managers are iterated over. Each iteration doubles the distance to a manager's ancestor pointer and
the distance their subtotals propagate, so a depth of d takes about log2(d) iterations over one row per
manager. The transitive closure is never built. Each iteration is materialized to shared storage, so
losing an executor requires recomputing at most part of one iteration.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from musterbook.functions.figures import null_as_false
from musterbook.operators.joins import skew_join
from musterbook.operators.ordering import MAX, add_running_aggregate
from musterbook.session import materialize

_CYCLE_BLOCK_SIZE = 65_536


@dataclass(frozen=True)
class Hierarchy:
    """A resolved reporting hierarchy, with each manager's root and descendant rollups.

    ``managers`` has one row per manager, with these columns:
        ``emplid``, ``supervisor_id``: unchanged from the input.
        ``endless``: whether the reporting chain is part of a cycle or leads into one.
        ``top``, ``depth``: for acyclic chains, the root and the distance to it.
        ``in_loop``: whether the manager is part of a cycle.
        ``anchor``: for cycle members, the cycle's minimum ``emplid`` and the ``steps`` to that person.
        ``own_<weight>``, ``direct_<weight>``: the manager's own weight, and the sum over direct reports.
        ``<weight>``, ``levels``: outside cycles, the sum over all descendants and the subtree height.
    """

    managers: DataFrame
    weights: Sequence[str]
    loop_members: int

    def organizations(self) -> DataFrame:
        """Return the direct and total weight rollups and ``levels`` for every manager, including cycle members."""
        columns = [
            "emplid",
            *(f"direct_{weight}" for weight in self.weights),
            *self.weights,
            "levels",
        ]
        trees = self.managers.where("NOT in_loop").select(*columns)
        return (
            trees.unionByName(self._loop_organizations().select(*columns))
            if self.loop_members
            else trees
        )

    def _loop_organizations(self) -> DataFrame:
        """Compute rollups for cycle members, whose descendants are the other members and every member's subtrees."""
        members = materialize(self._members_with_branches())
        cycles = members.groupBy("loop_id").agg(
            F.count("*").alias("size"),
            *(
                F.sum(f"hanging_{weight}").alias(f"all_{weight}")
                for weight in self.weights
            ),
        )
        members = skew_join(members, cycles, ["loop_id"])
        # Paths from members closer to the anchor wrap around the cycle to reach this member, so add the cycle size.
        levels = F.greatest("overall", F.col("earlier") + F.col("size")) - F.col(
            "place"
        )
        return (
            add_running_aggregate(
                members,
                ["loop_id"],
                "place",
                F.floor(F.col("place") / _CYCLE_BLOCK_SIZE),
                "reach",
                MAX,
            )
            .withColumns(
                {
                    weight: F.col(f"all_{weight}") - F.col(f"own_{weight}")
                    for weight in self.weights
                }
            )
            .withColumn("levels", levels)
        )

    def _members_with_branches(self) -> DataFrame:
        """Return cycle members with their anchor distance (``place``), subtree weights and maximum depth (``reach``)."""
        subtrees = (
            self.managers.where("endless AND NOT in_loop")
            .groupBy(F.col("supervisor_id").alias("emplid"))
            .agg(
                F.max("levels").alias("levels"),
                *(F.sum(weight).alias(weight) for weight in self.weights),
            )
        )
        # Each member has exactly one direct report in the cycle; any other is the root of a subtree.
        height = F.coalesce(
            F.col("levels") + 1, (F.col("direct_reports") > 1).cast("long")
        )
        subtree_weights = {
            f"hanging_{weight}": F.col(f"direct_{weight}") + F.zeroifnull(weight)
            for weight in self.weights
        }
        position_columns = {
            "loop_id": F.col("anchor.emplid"),
            "place": F.col("anchor.steps"),
            "reach": F.col("anchor.steps") + height,
        }
        members = self.managers.where("in_loop").drop("levels", *self.weights)
        return members.join(subtrees, "emplid", "left").withColumns(
            position_columns | subtree_weights
        )


class _IterationStats(NamedTuple):
    """Convergence counters for one iteration: managers reached by a descendant, and how many of them changed anchor."""

    reached: int
    anchors_moved: int


def resolve_hierarchy(people: DataFrame, weights: Sequence[str] = ()) -> Hierarchy:
    """Resolve every reporting chain to its root or cycle.

    ``people`` must be materialized, with one row per ``emplid``, a ``supervisor_id`` that may be unknown but not
    self-referencing, and non-null ``weights`` columns to roll up. The built-in ``reports`` weight is the headcount.
    """
    weights = ["reports", *weights]
    state, stats = _materialize_state(
        _build_initial_state(
            people.withColumn("reports", F.lit(1).cast("long")), weights
        )
    )
    # An iteration reaches the managers with a descendant at exactly the current jump distance. That set
    # shrinks until only cycle members remain, and a cycle is fully traversed once its anchor stops changing.
    previous_reached = None
    while stats.reached and (stats.reached != previous_reached or stats.anchors_moved):
        previous_reached = stats.reached
        advanced_state = _jump_pointers(state)
        state, stats = _materialize_state(
            _propagate_subtotals(state, advanced_state, weights)
        )
    managers = state.withColumns(
        {"endless": F.col("jump").isNotNull(), "in_loop": F.col("reached")}
    )
    return Hierarchy(
        managers.drop("jump", "reached", "anchor_moved"), weights, stats.reached
    )


def _build_initial_state(people: DataFrame, weights: Sequence[str]) -> DataFrame:
    """Build one state row per manager. ``top`` is the last node visited so far, and ``jump`` is its supervisor."""
    direct_totals = people.groupBy(F.col("supervisor_id").alias("emplid")).agg(
        *(F.sum(weight).alias(f"direct_{weight}") for weight in weights)
    )
    zero = F.lit(0).cast("long")
    return people.join(direct_totals, "emplid").select(
        *direct_totals.columns,
        "supervisor_id",
        F.col("supervisor_id").alias("jump"),
        F.col("emplid").alias("top"),
        zero.alias("depth"),
        F.struct("emplid", zero.alias("steps")).alias("anchor"),
        F.lit(False).alias("anchor_moved"),
        F.lit(True).alias("reached"),
        (zero + 1).alias("levels"),
        *(F.col(weight).alias(f"own_{weight}") for weight in weights),
        *(F.col(f"direct_{weight}").alias(weight) for weight in weights),
    )


def _jump_pointers(state: DataFrame) -> DataFrame:
    """Advance each unresolved manager's pointer by merging in the state of their ``jump`` ancestor."""
    ancestors = state.select(
        F.struct("jump", "top", "depth", "anchor").alias("ahead"),
        F.col("emplid").alias("jump"),
    )
    distance = F.col("depth") + 1
    has_lower_anchor = null_as_false("ahead.anchor.emplid < anchor.emplid")
    lower_anchor = F.col("ahead.anchor").withField(
        "steps", distance + F.col("ahead.anchor.steps")
    )
    updates = {
        "jump": F.col("ahead.jump"),
        "top": F.coalesce("ahead.top", "top"),
        "depth": F.coalesce(distance + F.col("ahead.depth"), "depth"),
        "anchor": F.when(has_lower_anchor, lower_anchor).otherwise(F.col("anchor")),
        "anchor_moved": has_lower_anchor,
    }
    joined = skew_join(state.where("jump IS NOT NULL"), ancestors, ["jump"], "left")
    return (
        joined.withColumns(updates)
        .drop("ahead")
        .unionByName(state.where("jump IS NULL"))
    )


def _propagate_subtotals(
    state: DataFrame, advanced_state: DataFrame, weights: Sequence[str]
) -> DataFrame:
    """Add each manager's subtotals to the ancestor that ``jump`` pointed to before it was advanced."""
    descendant_totals = (
        state.where("jump IS NOT NULL")
        .groupBy(F.col("jump").alias("emplid"))
        .agg(
            F.max(F.col("depth") + 1 + F.col("levels")).alias("far_levels"),
            *(F.sum(weight).alias(f"far_{weight}") for weight in weights),
        )
    )
    totals = {
        weight: F.col(weight) + F.zeroifnull(f"far_{weight}") for weight in weights
    }
    traversal_updates = {
        "reached": F.col("far_levels").isNotNull(),
        "levels": F.greatest("levels", "far_levels"),
    }
    return (
        advanced_state.join(descendant_totals, "emplid", "left")
        .withColumns(totals | traversal_updates)
        .select(*state.columns)
    )


def _materialize_state(state: DataFrame) -> tuple[DataFrame, _IterationStats]:
    observation = Observation()
    observed = state.observe(
        observation,
        F.count_if("reached").alias("reached"),
        F.count_if(F.col("reached") & F.col("anchor_moved")).alias("anchors_moved"),
    )
    return materialize(observed), _IterationStats(**observation.get)
