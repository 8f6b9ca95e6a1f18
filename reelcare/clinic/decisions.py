"""Resolve conflicts between validated posts in a batch. Each post is checked against the pre-batch table state."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcare.clinic.forms import SLOT_TAKEN
from reelcare.clinic.rules import IS_ACTIVE, SLOT_KEY
from reelcare.operators.numbering import first_per_group
from reelcare.plans.scratch import materialize


class Decision(NamedTuple):
    """Accepted posts, and the ``seq`` and ``errors`` of rejected posts. Superseded updates appear in neither."""

    accepted: DataFrame
    rejected: DataFrame


def resolve_updates(validated_posts: DataFrame) -> Decision:
    """Accept all valid inserts and the latest valid update (highest ``seq``) for each existing row."""
    validated_posts = materialize(validated_posts)
    valid = validated_posts.filter("errors = ''")
    latest_updates = first_per_group(
        valid.filter("id IS NOT NULL"), ["id"], [F.desc("seq")]
    )
    return Decision(
        latest_updates.union(valid.filter("id IS NULL")),
        validated_posts.filter("errors <> ''").select("seq", "errors"),
    )


def resolve_slot_conflicts(validated_posts: DataFrame) -> Decision:
    """Apply ``resolve_updates``, then assign each free slot to the lowest ``seq``. Stored bookings keep their slots."""
    decision = resolve_updates(validated_posts)
    candidates = decision.accepted
    slot_assignments = first_per_group(
        candidates.filter(f"{IS_ACTIVE} AND NOT slot_held"), SLOT_KEY, ["seq"]
    )
    return _reject_conflicting_posts(
        decision,
        slot_assignments.union(candidates.filter(f"NOT {IS_ACTIVE}")),
        SLOT_TAKEN,
    )


def resolve_new_id_conflicts(validated_posts: DataFrame) -> Decision:
    """Apply ``resolve_updates``, then accept only the post with the lowest ``seq`` for each ``new_id``."""
    decision = resolve_updates(validated_posts)
    return _reject_conflicting_posts(
        decision,
        first_per_group(decision.accepted, ["new_id"], ["seq"]),
        "new_id_taken",
    )


def _reject_conflicting_posts(
    decision: Decision, accepted: DataFrame, reason: str
) -> Decision:
    accepted = materialize(accepted)
    conflicts = decision.accepted.join(accepted, "seq", "left_anti").select(
        "seq", F.lit(reason)
    )
    return Decision(accepted, decision.rejected.union(conflicts))
