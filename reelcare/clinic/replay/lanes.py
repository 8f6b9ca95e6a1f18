"""Partition requests into independent lanes and load the stored state that each lane needs.

Every request belongs to one employee id, and only an id change links two ids. Each connected component
of ids is a ``family``, which normally maps to one lane. A skewed family is split further into shards,
each holding whole clusters of requests that share a row or a time slot. The few requests that create,
delete or change an employee id are replicated to every shard, and ``answers`` marks the one replica that
emits the result. No single shard knows whether a doctor still has dependent rows, so the replicas carry
an assumption in ``assumed``.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcare.clinic.replay.requests import VISIT_FORMS
from reelcare.clinic.rules import IS_ACTIVE, PROCEDURES
from reelcare.functions.times import micros_since_epoch
from reelcare.operators.components import component_labels, find_connected_groups
from reelcare.operators.joins import select_ids_as, join_derived, union_with_label
from reelcare.operators.numbering import number_within
from reelcare.plans.scratch import materialize

LANE_KEY = ["family", "shard"]
REQUESTS_PER_SHARD = 5_000

_IS_VISIT = f"form IN {VISIT_FORMS}"
_CHANGES_EMPLOYEE_IDS = "form IN ('employee_rekey', 'employee_delete') OR form = 'employee_save' AND is_insert"
_REFERENCED_APPOINTMENT_ID = "IF(startswith(form, 'appointment'), id, appointment_id)"
_REFERENCED_PROCEDURE_ID = "IF(startswith(form, 'procedure'), id, NULL)"


def assign_lanes(requests: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the keys and timestamps of well-formed requests with their assigned ``family`` and ``shard``."""
    rekey_edges = requests.filter("form = 'employee_rekey'").selectExpr(
        "id AS a", "new_id AS b"
    )
    labelled = requests.join(
        component_labels(rekey_edges).toDF("employee_id", "label"),
        "employee_id",
        "left",
    )
    lanes = materialize(
        labelled.selectExpr(
            "coalesce(label, employee_id) AS family",
            "0L AS shard",
            "true AS answers",
            "boolean(NULL) AS assumed",
            *(
                "seq",
                "form",
                "employee_id",
                "id",
                "is_insert",
                "new_id",
                "appointment_id",
                "status",
            ),
            "appointment_datetime",
        )
    )
    skewed_families = (
        lanes.groupBy("family").count().filter(F.col("count") > REQUESTS_PER_SHARD)
    )
    if skewed_families.isEmpty():
        return lanes
    skewed_families = materialize(skewed_families)
    sharded = _assign_shards(lanes.join(skewed_families, "family", "left_semi"), tables)
    return materialize(
        lanes.join(skewed_families, "family", "left_anti").unionByName(sharded)
    )


def find_batch_end_seq(lanes: DataFrame, requests_per_lane: int) -> int | None:
    """Return a cutoff seq that keeps every lane within ``requests_per_lane``, or None if no lane exceeds it."""
    oversized_lanes = (
        lanes.groupBy(LANE_KEY).count().filter(F.col("count") > requests_per_lane)
    )
    if oversized_lanes.isEmpty():
        return None
    queued = lanes.join(oversized_lanes, LANE_KEY, "left_semi").select(
        F.concat_ws("/", *LANE_KEY).alias("lane"), "seq"
    )
    lane_cutoffs = number_within(queued, "lane", ["seq"]).filter(
        F.col("row_no") == requests_per_lane
    )
    return lane_cutoffs.agg(F.min("seq")).first()[0]


def build_lane_events(lanes: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the requests with the stored state that their lane needs. State rows have a null seq.

    A lane receives the rows that its requests reference and only counts for the rest, so its size does
    not depend on the number of stored rows per doctor.
    """
    appointments = tables["appointments"]
    procedures = tables[PROCEDURES]
    employee_ids = materialize(_get_referenced_employee_ids(lanes, LANE_KEY))

    def get_referenced_rows(key_expr: str, table: DataFrame, column: str) -> DataFrame:
        keys = (
            lanes.selectExpr(*LANE_KEY, f"{key_expr} AS {column}").dropna().distinct()
        )
        family_rows = table.join(
            employee_ids.select("family", "employee_id").distinct(), "employee_id"
        )
        return family_rows.join(keys, ["family", column])

    row_counts = (
        appointments.select("employee_id")
        .union(procedures.select("employee_id"))
        .groupBy("employee_id")
        .count()
    )
    slot_counts = (
        appointments.filter(IS_ACTIVE)
        .groupBy("employee_id", "appointment_datetime")
        .count()
    )
    state_by_form = {
        "stored_employee": employee_ids.join(
            select_ids_as(tables["employees"], "employee_id"), "employee_id"
        ),
        "stored_work": employee_ids.filter("shard = 0").join(row_counts, "employee_id"),
        "stored_slot": get_referenced_rows(
            "appointment_datetime", slot_counts, "appointment_datetime"
        ),
        "stored_appointment": get_referenced_rows(
            _REFERENCED_APPOINTMENT_ID,
            appointments.select("id", "employee_id", "appointment_datetime", "status"),
            "id",
        ),
        "stored_procedure": get_referenced_rows(
            _REFERENCED_PROCEDURE_ID, procedures.select("id", "employee_id"), "id"
        ),
    }
    stored_state = union_with_label(
        state_by_form, "form", fill_missing=True
    ).withColumnRenamed("count", "rows")
    events = lanes.unionByName(stored_state, allowMissingColumns=True)
    return events.withColumn("time", micros_since_epoch(F.col("appointment_datetime")))


def _get_referenced_employee_ids(
    requests: DataFrame, group_cols: list[str]
) -> DataFrame:
    referenced_id = F.explode(F.array("employee_id", "new_id")).alias("employee_id")
    return requests.select(*group_cols, referenced_id).dropna().distinct()


def _assign_shards(requests: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Hash-partition clusters into shards, capping the shard count so replicas never outnumber other requests."""
    clusters = _cluster_requests(requests.filter(_IS_VISIT), tables["appointments"])
    flagged = materialize(
        requests.join(clusters, "seq", "left").withColumn(
            "copied", F.expr(_CHANGES_EMPLOYEE_IDS)
        )
    )
    shard_counts = flagged.groupBy("family").agg(
        F.expr(
            f"ceil((count_if(NOT copied) + 1) / greatest(count_if(copied), {REQUESTS_PER_SHARD})) AS shards"
        )
    )
    shard_ids = F.expr(
        "IF(copied, sequence(0, shards - 1), array(pmod(xxhash64(coalesce(cluster, seq)), shards)))"
    )
    with_shard_counts = join_derived(flagged.drop("shard"), shard_counts, ["family"])
    sharded = with_shard_counts.select(
        "*", F.posexplode(shard_ids).alias("copy", "shard")
    )
    # Assume the likely case: a doctor with many requests has dependent rows, and a rekey's target id has none.
    assumption = F.expr(
        "IF(shards > 1 AND form IN ('employee_delete', 'employee_rekey'), form = 'employee_delete', NULL)"
    )
    return sharded.withColumns(
        {"answers": F.col("copy") == 0, "assumed": assumption}
    ).select(requests.columns)


def _cluster_requests(visits: DataFrame, appointments: DataFrame) -> DataFrame:
    """Return ``seq`` and ``cluster``, grouping a family's requests that reference the same row or start time."""
    stored_times = appointments.selectExpr(
        "id AS appointment", "appointment_datetime AS stored_time"
    )
    key_cols = {
        "procedure": F.expr(_REFERENCED_PROCEDURE_ID),
        "slot": micros_since_epoch(F.col("appointment_datetime")),
        "stored_slot": micros_since_epoch(F.col("stored_time")),
    }
    request_keys = (
        visits.withColumn("appointment", F.expr(_REFERENCED_APPOINTMENT_ID))
        .join(stored_times, "appointment", "left")
        .withColumns(key_cols)
        .unpivot(
            [F.col("seq").alias("id"), "family"],
            ["appointment", *key_cols],
            "kind",
            "key",
        )
        .replace("stored_slot", "slot", "kind")
        .dropna()
    )
    groups = find_connected_groups(
        visits.selectExpr("seq AS id"),
        materialize(request_keys),
        ["family", "kind", "key"],
    )
    return groups.selectExpr("id AS seq", "group_id AS cluster")
