"""Job that replays the clinic's form posts into the store at ``output``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcare.clinic.replay.effects import apply_requests
from reelcare.clinic.replay.lanes import (
    assign_lanes,
    build_lane_events,
    find_batch_end_seq,
)
from reelcare.clinic.replay.referee import decide
from reelcare.clinic.replay.requests import (
    STAFF_FORMS,
    VISIT_FORMS,
    get_claimed_ids,
    get_max_id_by_form,
    get_last_used_ids,
    prepare_requests,
)
from reelcare.clinic.rules import RULES
from reelcare.operators.numbering import running_aggregate
from reelcare.plans.scratch import materialize, scratch_scope
from reelcare.sources.posts import PostBatch
from reelcare.sources.store import Output

JOURNAL = "replay_journal"


def replay_clinic_posts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    requests_per_lane: int = 1_000_000,
) -> DataFrame:
    """Apply all saves, dismissals, deletes and id changes as if they ran serially in seq order.

    Posts are processed in steps of at most ``requests_per_lane`` requests per lane; one step is usually enough.
    Each step is committed separately, so an interrupted replay resumes after the last commit. Once a table is
    partitioned by bucket or month, a step rewrites only the affected partitions. Returns the journal, which
    records whether each post was applied, its record id and its errors.
    """
    if requests_per_lane < 1:
        raise ValueError("requests_per_lane must be at least 1")
    batch = PostBatch(spark, data_dir, output, *STAFF_FORMS, *VISIT_FORMS)
    store = batch.store
    with scratch_scope(spark):
        tables = {name: store.read(name) for name in RULES}
        last_ids = {
            form: max(last_id, store.mark(form) or 0)
            for form, last_id in get_last_used_ids(tables).items()
        }
        requests = remaining = materialize(
            prepare_requests(batch.posts, tables, last_ids)
        )
        while (
            last_seq := _replay_step(batch, remaining, last_ids, requests_per_lane)
        ) is not None:
            remaining = requests.filter(F.col("seq") > last_seq)
    return store.read(JOURNAL)


def _replay_step(
    batch: PostBatch,
    requests: DataFrame,
    last_ids: dict[str, int],
    requests_per_lane: int,
) -> int | None:
    """Apply and commit the next step of requests. Return its last seq, or None if no requests remain."""
    store = batch.store
    with scratch_scope(store.spark):
        tables = {name: store.read(name) for name in RULES}
        lanes = assign_lanes(requests.filter("errors = ''"), tables)
        last_seq = find_batch_end_seq(lanes, requests_per_lane)
        in_step = F.lit(True) if last_seq is None else F.col("seq") <= last_seq
        results = decide(
            build_lane_events(lanes.filter(in_step), tables)
        ).withColumnRenamed("errors", "verdict")
        validated = requests.filter(in_step).join(results, "seq", "left")
        validated = materialize(
            validated.withColumn("errors", F.coalesce("verdict", "errors"))
        )
        validated = _reject_early_dismissals(validated, tables["employees"])
        max_claimed_ids = get_max_id_by_form(get_claimed_ids(requests.filter(in_step)))
        journal = validated.selectExpr(
            "seq", "form", "errors = '' AS applied", "id AS record_id", "errors"
        )
        batch.only(validated).commit(
            {
                **apply_requests(validated.filter("errors = ''"), store),
                JOURNAL: Output(journal, append=True),
            },
            validated.filter("errors <> ''"),
            marks={
                form: max(last_id, store.mark(form) or 0, max_claimed_ids[form])
                for form, last_id in last_ids.items()
            },
        )
    store.drop_own_leftovers()
    return last_seq


def _reject_early_dismissals(validated: DataFrame, employees: DataFrame) -> DataFrame:
    """Reject dismissals dated before the hire date as of their seq. No other request depends on their outcome."""
    stored_hire_dates = employees.selectExpr("id AS doctor", "hire_date")
    staff_requests = validated.filter(
        "errors = '' AND form IN ('employee_save', 'employee_dismiss')"
    )
    history = staff_requests.select(
        "doctor", "seq", "form", "hire_date", "dismissal_date"
    )
    history = history.unionByName(stored_hire_dates, allowMissingColumns=True)
    hire_record = F.when(
        ~F.col("form").eqNullSafe("employee_dismiss"), F.struct("hire_date")
    )
    forward_filled = running_aggregate(
        history,
        ["doctor", "seq"],
        partial(F.last, ignorenulls=True),
        hire_record,
        "hiring",
    )
    early_dismissals = forward_filled.filter(
        "form = 'employee_dismiss' AND dismissal_date < hiring.hire_date"
    )
    flagged = validated.join(
        early_dismissals.selectExpr("seq", "'dismissal_order' AS refusal"),
        "seq",
        "left",
    )
    return materialize(flagged.withColumn("errors", F.coalesce("refusal", "errors")))
