"""Streaming jobs that incrementally update clinic tables from booking requests, appointments and procedures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcare.clinic.forms import (
    SLOT_TAKEN,
    check_appointment_posts,
    get_requested_slots,
)
from reelcare.clinic.revenue import completion_month, salary, aggregate_revenue
from reelcare.clinic.rules import IS_ACTIVE, PROCEDURES, derive_appointment_status
from reelcare.functions.parsing import parse_id
from reelcare.functions.text import tidy
from reelcare.operators.joins import build_pushdown_filter
from reelcare.plans.scratch import materialize
from reelcare.sources.partitions import BucketedTable
from reelcare.sources.store import Output, Store
from reelcare.sources.tables import read_table, read_tables, stream_table
from reelcare.streaming.runner import run_stream

# A procedure fulfils a booking if it is completed within this window from the scheduled start.
COMPLETION_WINDOW_CONDITION = "completion_date BETWEEN appointment_datetime AND appointment_datetime + INTERVAL 24 HOURS"
# Initial bucket count for tables with the full appointment history, since a batch only touches recent rows.
HISTORY_BUCKETS = 64

_LINK_SCHEMA = "appointment_id bigint, employee_id bigint"
_PROCEDURE_SCHEMA = "procedure_id bigint, completion_date timestamp_ntz"


def stream_booking_admission(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Assign each doctor's slot to the valid booking request with the lowest seq, regardless of arrival order.

    A late-arriving request with a lower seq replaces the slot's current holder, whose decision is
    updated. A redelivered request keeps its existing decision.
    """
    store = Store(spark, output)
    slot_key = ["employee_id", "slot"]
    claim_schema = "seq bigint, employee_id bigint, slot timestamp_ntz"
    decisions = BucketedTable(
        store, "booking_decisions", ["seq"], f"{claim_schema}, outcome string"
    )
    slot_holders = BucketedTable(
        store, "slot_holders", slot_key, claim_schema, together="date(slot)"
    )
    holds_slot = "live AND outcome = 'accepted'"

    def process_batch(batch: DataFrame) -> dict[str, Output]:
        requests = materialize(batch, reader=spark)
        initial_outcomes = check_appointment_posts(
            requests, *_read_pruned_tables(requests, data_dir)
        ).selectExpr(
            "seq",
            "employee_id",
            "IF(errors = '', appointment_datetime, NULL) AS slot",
            f"CASE WHEN errors <> '' THEN 'invalid' WHEN slot_held THEN '{SLOT_TAKEN}' ELSE 'accepted' END AS outcome",
            f"({IS_ACTIVE}) IS TRUE AS live",
        )
        outcomes = materialize(initial_outcomes)
        claims = outcomes.filter(holds_slot).select("seq", *slot_key)
        candidates = materialize(
            claims.unionByName(slot_holders.rows_of(claims)).distinct()
        )
        accepted = (
            candidates.groupBy(slot_key)
            .agg(F.min("seq").alias("seq"))
            .selectExpr("seq", "'accepted' AS outcome")
        )
        resolved = materialize(
            candidates.join(accepted, "seq", "left").fillna({"outcome": SLOT_TAKEN})
        )
        return {
            **slot_holders.upsert(resolved.filter("outcome = 'accepted'")),
            **decisions.upsert(
                outcomes.filter(f"NOT ({holds_slot})")
                .drop("live")
                .unionByName(resolved)
            ),
        }

    posts = stream_table(spark, data_dir, "form_posts", files_per_batch)
    run_stream(
        decisions.name,
        posts.filter("form = 'appointment_save' AND appointment_id IS NULL"),
        store,
        process_batch,
        every,
    )
    return decisions.read()


def stream_completion_trigger(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append incoming procedures and mark their appointments as done, unless cancelled."""
    store = Store(spark, output)
    initial_rows = read_table(spark, data_dir, "appointments").selectExpr(
        "*", "0L AS procedure_count"
    )
    appointments = BucketedTable(
        store,
        "tracked_appointments",
        ["id"],
        initial_rows,
        least_buckets=HISTORY_BUCKETS,
    )
    column_updates = {
        "status": derive_appointment_status(F.col("count").isNotNull()),
        "procedure_count": F.expr("procedure_count + coalesce(count, 0)"),
    }

    def process_batch(batch: DataFrame) -> dict[str, Output]:
        batch_counts = materialize(
            batch.groupBy(F.col("appointment_id").alias("id")).count().dropna(),
            reader=spark,
        )

        def apply_updates(existing: DataFrame) -> DataFrame:
            return (
                existing.join(batch_counts, "id", "left")
                .withColumns(column_updates)
                .drop("count")
            )

        return {
            "recorded_procedures": Output(batch, append=True),
            **appointments.rewrite(batch_counts, apply_updates),
        }

    run_stream(
        appointments.name,
        stream_table(spark, data_dir, PROCEDURES, files_per_batch),
        store,
        process_batch,
        every,
    )
    return appointments.read().select("id", "status", "procedure_count")


def stream_monthly_payroll(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each doctor's monthly revenue and salary. Late-arriving procedures update their completion month."""
    store = Store(spark, output)
    schema = "doctor_id bigint, month date, procedure_count bigint, revenue decimal(28,2), salary decimal(28,2)"
    payroll = BucketedTable(store, "monthly_payroll", ["doctor_id", "month"], schema)
    procedures = stream_table(spark, data_dir, PROCEDURES, files_per_batch)
    monthly_revenue = aggregate_revenue(
        procedures.dropna(subset=["employee_id", "completion_date"]),
        F.col("employee_id").alias("doctor_id"),
        completion_month(),
    )

    def process_batch(batch: DataFrame) -> dict[str, Output]:
        # Materialize the batch so the aggregation runs in full exactly once, which commits its state.
        doctors = read_table(spark, data_dir, "employees").selectExpr(
            "id AS doctor_id", "salary_percentage"
        )
        return payroll.upsert(
            materialize(batch, reader=spark)
            .join(doctors, "doctor_id")
            .select("*", salary())
        )

    run_stream(
        payroll.name, monthly_revenue, store, process_batch, every, mode="update"
    )
    return payroll.read()


def stream_booking_fulfilment(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Left join active bookings to procedures within the completion window; unmatched bookings get nulls.

    Spark's stream-stream outer join requires a watermark, which would drop late rows and delay the most
    recent unmatched ones. Instead, an unmatched booking is emitted immediately and retracted when a match
    arrives. A procedure that arrives before its booking is buffered in ``waiting_procedures``.
    """
    store = Store(spark, output)
    key_cols = ["appointment_id"]
    join_keys = ["appointment_id", "employee_id"]
    booking_cols = [*join_keys, "appointment_datetime"]
    procedure_cols = [*join_keys, "procedure_id", "completion_date"]
    schema = f"{_LINK_SCHEMA}, appointment_datetime timestamp_ntz, {_PROCEDURE_SCHEMA}"
    fulfilment = BucketedTable(
        store, "booking_fulfilment", key_cols, schema, least_buckets=HISTORY_BUCKETS
    )
    pending = BucketedTable(
        store, "waiting_procedures", key_cols, f"{_LINK_SCHEMA}, {_PROCEDURE_SCHEMA}"
    )

    def process_batch(batch: DataFrame) -> dict[str, Output]:
        incoming = materialize(batch, reader=spark)
        new_bookings = incoming.filter("procedure_id IS NULL")
        new_procedures = incoming.filter("procedure_id IS NOT NULL")
        bookings = materialize(
            new_bookings.unionByName(fulfilment.rows_of(new_procedures))
            .select(booking_cols)
            .distinct()
        )
        procedures = new_procedures.select(procedure_cols).union(
            pending.rows_of(new_bookings)
        )
        matches = materialize(
            procedures.join(bookings, join_keys).filter(COMPLETION_WINDOW_CONDITION)
        )
        matched_ids = matches.select(
            F.col("appointment_id").alias("served_id")
        ).distinct()

        def update_fulfilment(existing: DataFrame) -> DataFrame:
            is_retracted = F.expr("appointment_id = served_id AND procedure_id IS NULL")
            return (
                existing.unionByName(new_bookings)
                .join(matched_ids, is_retracted, "left_anti")
                .unionByName(matches)
            )

        def update_pending(existing: DataFrame) -> DataFrame:
            return existing.union(new_procedures.select(procedure_cols)).join(
                bookings, key_cols, "left_anti"
            )

        return {
            **fulfilment.rewrite(incoming, update_fulfilment),
            **pending.rewrite(incoming, update_pending),
        }

    booking_stream = stream_table(spark, data_dir, "appointments", files_per_batch)
    booking_stream = booking_stream.filter(
        f"{IS_ACTIVE} AND appointment_datetime IS NOT NULL"
    ).withColumnRenamed("id", "appointment_id")
    procedure_stream = stream_table(spark, data_dir, PROCEDURES, files_per_batch)
    procedure_stream = procedure_stream.dropna(
        subset=[*join_keys, "completion_date"]
    ).withColumnRenamed("id", "procedure_id")
    events = booking_stream.select(booking_cols).unionByName(
        procedure_stream.select(procedure_cols), allowMissingColumns=True
    )
    run_stream(fulfilment.name, events, store, process_batch, every)
    return fulfilment.read().select(
        "appointment_id", "procedure_id", "appointment_datetime", "completion_date"
    )


def _read_pruned_tables(requests: DataFrame, data_dir: str) -> list[DataFrame]:
    """Read appointments, employees, patients and services, pruned to avoid large shuffles for a small batch."""
    appointments, employees, patients, services = read_tables(
        requests.sparkSession,
        data_dir,
        "appointments",
        "employees",
        "patients",
        "services",
    )
    doctor_ids = requests.selectExpr("employee_id AS id").distinct()
    patient_ids = requests.select(
        parse_id(tidy(F.col("fields.patient_id"))).alias("id")
    ).distinct()
    return [
        appointments.filter(
            build_pushdown_filter("appointment_datetime", get_requested_slots(requests))
        ),
        employees.filter(build_pushdown_filter("id", doctor_ids)).join(
            doctor_ids, "id"
        ),
        patients.filter(build_pushdown_filter("id", patient_ids)).join(
            patient_ids, "id"
        ),
        services,
    ]
