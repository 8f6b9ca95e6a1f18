"""Full refresh and incremental updates of the procedures table, partitioned by month."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcare.clinic import forms
from reelcare.clinic.decisions import resolve_updates
from reelcare.clinic.records import BucketedRecordTable, prepare_served_updates
from reelcare.clinic.rules import PROCEDURES
from reelcare.functions.money import total
from reelcare.operators.changes import delete_rows, match_requests, upsert_rows
from reelcare.operators.numbering import largest_id
from reelcare.plans.scratch import materialize, scratch_scope
from reelcare.sources.id_marks import ID_MARKS
from reelcare.sources.partitions import build_partitioned_output, rewrite_partitions
from reelcare.sources.posts import PostBatch
from reelcare.sources.store import Layout, Output, Store
from reelcare.sources.tables import read_table

MONTHLY_LAYOUT = Layout(
    "month",
    "trunc(date(completion_date), 'month')",
    ["employee_id", "completion_date", "id"],
)
# Name of both the per-run statistics table and the store mark used as the run counter.
RUNS_TABLE = "procedure_runs"
_CHANGE_TYPES = ("added", "removed", "changed")


def publish_procedures_by_month(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rewrite the procedures partitioned by month, with files sorted by doctor and time.

    This enables partition pruning on date and row group skipping on doctor. Range partitioning spreads a
    skewed month or doctor across many files. Returns per-partition statistics computed from the written data.
    """
    store = Store(spark, output)
    store.commit(
        {
            PROCEDURES: build_partitioned_output(
                read_table(spark, data_dir, PROCEDURES), MONTHLY_LAYOUT
            )
        }
    )
    return (
        store.read_partitions(PROCEDURES)
        .groupBy("month")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("employee_id").alias("doctor_count"),
            total("actual_price").alias("revenue"),
        )
    )


def apply_procedure_posts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    before: datetime | None = None,
) -> DataFrame:
    """Apply pending upserts and then deletes to the procedures, rewriting only the affected monthly partitions.

    Each run reads the unprocessed posts, optionally limited to those posted earlier than ``before``. New ids follow
    ``id_mark``, the table's id high-water mark, so deleted ids are never reused. The partitions, served
    appointments, rejected posts, high-water mark and run statistics are committed together.

    Returns the statistics for each month with rows before or after the run: the number of ids ``added``,
    ``removed`` or ``changed`` in any column, and the resulting row count, revenue and maximum id.
    """
    batch = PostBatch(
        spark, data_dir, output, "procedure_save", "procedure_delete", before=before
    )
    run_no = (batch.store.mark(RUNS_TABLE) or 0) + 1
    with scratch_scope(spark):
        _run(batch, run_no)
    return batch.store.read(RUNS_TABLE).filter(F.col("run_no") == run_no)


def maintain_procedures_by_month(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: datetime = datetime(2026, 1, 1),
    days_per_run: int = 10,
    runs: int = 3,
) -> DataFrame:
    """Process the backlog of procedure posts in incremental runs and return the statistics for all runs.

    Run ``n`` calls ``apply_procedure_posts`` with a cutoff ``n * days_per_run`` days after ``start``; the last run
    processes all remaining posts. Committed runs are skipped, so an interrupted job resumes where it stopped.
    """
    if runs < 1 or days_per_run < 1:
        raise ValueError("runs and days_per_run must be at least 1")
    store = Store(spark, output, base=data_dir)
    for run_no in range((store.mark(RUNS_TABLE) or 0) + 1, runs + 1):
        cutoff = (
            start + timedelta(days=run_no * days_per_run) if run_no < runs else None
        )
        apply_procedure_posts(spark, data_dir, store.root, cutoff)
    return Store(spark, store.root, base=data_dir).read(RUNS_TABLE)


def _run(batch: PostBatch, run_no: int) -> None:
    store = batch.store
    table = BucketedRecordTable(batch.store, PROCEDURES)
    existing, *parents = store.read_all(
        PROCEDURES, "appointments", "employees", "patients", "services"
    )
    decision = resolve_updates(
        forms.check_procedure_posts(batch.posts, existing, *parents)
    )
    upserts = table.numbered(decision.accepted, fresh_ids=True)
    delete_requests = forms.parse_delete_posts(batch.posts, "procedure")
    target_rows = materialize(
        existing.join(
            upserts.select("id").union(delete_requests.select("id")).distinct(),
            "id",
            "left_semi",
        )
    )
    deletes = match_requests(
        upsert_rows(target_rows, upserts), delete_requests, owner=["employee_id"]
    )
    old_rows = target_rows.join(
        upserts.select("id").union(deletes.keys), "id", "left_semi"
    )
    new_rows = delete_rows(upserts.select(existing.columns), deletes.keys)

    def apply_changes(df: DataFrame) -> DataFrame:
        return delete_rows(df, old_rows).union(new_rows)

    high_water_mark = (
        largest_id(existing.select("id").union(upserts.select("id")), table.id_mark())
        or 0
    )
    stats = _compute_monthly_stats(
        apply_changes(existing), _classify_changes(old_rows, new_rows)
    )
    stats = stats.select(
        F.lit(run_no).alias("run_no"),
        "*",
        F.lit(high_water_mark).cast("bigint").alias("id_mark"),
    )
    outputs = {
        **rewrite_partitions(
            store, PROCEDURES, MONTHLY_LAYOUT, old_rows.union(new_rows), apply_changes
        ),
        **prepare_served_updates(store, upserts),
        RUNS_TABLE: Output(stats, append=True),
    }
    batch.commit(
        outputs,
        decision.rejected,
        deletes.rejected,
        marks={RUNS_TABLE: run_no, ID_MARKS[PROCEDURES]: high_water_mark},
    )


def _classify_changes(old_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Flag whether each affected (id, month) pair was added, removed or changed."""
    month_expr = f"{MONTHLY_LAYOUT.expression} AS month"
    before = old_rows.selectExpr("id", month_expr, "struct(*) AS was")
    after = new_rows.selectExpr("id", month_expr, "struct(*) AS now")
    joined = before.alias("old").join(
        after.alias("new"),
        F.expr("old.id = new.id AND old.month <=> new.month"),
        "full",
    )
    return joined.selectExpr(
        "coalesce(old.month, new.month) AS month",
        "was IS NULL added",
        "now IS NULL removed",
        "was <> now changed",
    )


def _compute_monthly_stats(procedures: DataFrame, changes: DataFrame) -> DataFrame:
    current_rows = procedures.selectExpr(
        f"{MONTHLY_LAYOUT.expression} AS month", "id", "actual_price"
    )
    return (
        current_rows.unionByName(changes, allowMissingColumns=True)
        .groupBy("month")
        .agg(
            *(
                F.count_if(change_type).alias(change_type)
                for change_type in _CHANGE_TYPES
            ),
            F.count("id").alias("row_count"),
            total("actual_price").alias("revenue"),
            F.max("id").alias("largest_id"),
        )
    )
