"""Accept or reject each lane's requests in seq order.

This is the only sequential part of a replay, and it operates only on keys, timestamps and counts.
"""

import sys
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelcare.clinic.replay.lanes import LANE_KEY
from reelcare.clinic.rules import CANCELLED, DONE, ACTIVE_STATUSES
from reelcare.operators.joins import union_all
from reelcare.plans.scratch import materialize

_RESULT_ARROW_SCHEMA = pa.schema(
    {
        "family": "int64",
        "seq": "int64",
        "errors": "string",
        "doctor": "int64",
        "assumed": "bool",
        "rows": "int64",
    }
)
_RESULT_SCHEMA = from_arrow_schema(_RESULT_ARROW_SCHEMA)


class _Event(NamedTuple):
    """A request, or a row of stored state if seq is null. Each form uses only some of the optional fields."""

    family: int
    shard: int
    seq: int | None
    answers: bool | None
    assumed: bool | None
    form: str
    employee_id: int
    id: int | None
    is_insert: bool | None
    new_id: int | None
    appointment_id: int | None
    status: str | None
    time: int | None
    rows: int | None


def decide(events: DataFrame) -> DataFrame:
    """Validate each request against its lane's state and return ``seq``, ``errors`` and ``doctor``.

    ``doctor`` is the doctor's original id, before any of these requests changed it.

    When a result depends on an assumption about an id's dependent rows, every shard reports its partial count.
    If the total contradicts an assumption, the family is replayed with the corrected value. Results before the
    first wrong assumption are correct, so each pass resolves at least that one, and the first usually resolves all.
    """
    final_results = []
    while True:
        sorted_events = (
            events.select(*_Event._fields)
            .repartition(*LANE_KEY)
            .sortWithinPartitions(*LANE_KEY, "seq")
        )
        results = materialize(sorted_events.mapInArrow(_replay_lanes, _RESULT_SCHEMA))
        partial_counts = results.where("rows IS NOT NULL")
        totals = partial_counts.groupBy("family", "seq", "assumed").agg(
            F.sum("rows").alias("rows")
        )
        corrections = totals.where("assumed <> (rows > 0)").selectExpr(
            "family", "seq", "NOT assumed AS corrected"
        )
        if corrections.isEmpty():
            return (
                union_all([*final_results, results])
                .where("errors IS NOT NULL")
                .select("seq", "errors", "doctor")
            )
        corrections = materialize(corrections)
        final_results.append(results.join(corrections, "family", "left_anti"))
        retry_events = events.join(corrections, "family", "left_semi").join(
            corrections, ["family", "seq"], "left"
        )
        events = materialize(
            retry_events.withColumn("assumed", F.coalesce("corrected", "assumed")).drop(
                "corrected"
            )
        )


def _replay_lanes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current_key, lane = None, _LaneStateMachine()
    for batch in batches:
        results = []
        for event in map(_Event, *(column.to_pylist() for column in batch.columns)):
            if (event.family, event.shard) != current_key:
                current_key = (event.family, event.shard)
                lane = _LaneStateMachine()
            state, lane.counted = lane.desks[event.employee_id], None
            error = getattr(lane, event.form)(state, event) or ""
            if event.answers or lane.counted is not None:
                errors = error if event.answers else None
                result = (
                    event.family,
                    event.seq,
                    errors,
                    state.doctor,
                    event.assumed,
                    lane.counted,
                )
                results.append(dict(zip(_RESULT_ARROW_SCHEMA.names, result)))
        yield pa.RecordBatch.from_pylist(results, _RESULT_ARROW_SCHEMA)


class _EmployeeState:
    """The state of one employee id within a lane. An id change moves the whole state to the new id."""

    def __init__(self) -> None:
        self.doctor: int | None = None
        self.rows = 0
        self.appointments: dict[int, tuple[int | None, str | None]] = {}
        self.procedures: set[int] = set()
        self.live_at: Counter = Counter()

    def book(self, appointment_id: int, time: int | None, status: str | None) -> None:
        self.appointments[appointment_id] = time, status
        self.live_at[time] += status in ACTIVE_STATUSES
        self.rows += 1

    def unbook(self, appointment_id: int) -> tuple[int | None, str | None]:
        time, status = self.appointments.pop(appointment_id)
        self.live_at[time] -= status in ACTIVE_STATUSES
        self.rows -= 1
        return time, status


class _LaneStateMachine:
    """Lane state with one handler per event form. Request handlers return an error code, or None if applied."""

    def __init__(self) -> None:
        self.desks: dict[int, _EmployeeState] = defaultdict(_EmployeeState)
        self.counted: int | None = None

    def has_rows(self, state: _EmployeeState, request: _Event) -> bool:
        if request.assumed is None:
            return state.rows > 0
        self.counted = state.rows
        return request.assumed

    def stored_employee(self, state: _EmployeeState, event: _Event) -> None:
        state.doctor = event.employee_id

    def stored_work(self, state: _EmployeeState, event: _Event) -> None:
        state.rows = event.rows

    def stored_slot(self, state: _EmployeeState, event: _Event) -> None:
        state.live_at[event.time] = event.rows

    def stored_appointment(self, state: _EmployeeState, event: _Event) -> None:
        state.appointments[event.id] = event.time, event.status

    def stored_procedure(self, state: _EmployeeState, event: _Event) -> None:
        state.procedures.add(event.id)

    def employee_save(self, state: _EmployeeState, request: _Event) -> str | None:
        if request.is_insert:
            state.doctor = request.id
        return "id" if state.doctor is None else None

    def employee_dismiss(self, state: _EmployeeState, request: _Event) -> str | None:
        return "id" if state.doctor is None else None

    def employee_delete(self, state: _EmployeeState, request: _Event) -> str | None:
        if state.doctor is None:
            return "id"
        if self.has_rows(state, request):
            return "refused"
        del self.desks[request.id]
        return None

    def employee_rekey(self, state: _EmployeeState, request: _Event) -> str | None:
        if state.doctor is None:
            return "id"
        target_state = self.desks[request.new_id]
        if target_state.doctor is not None or self.has_rows(target_state, request):
            return "new_id_taken"
        self.desks[request.new_id] = self.desks.pop(request.id)
        return None

    def appointment_save(self, state: _EmployeeState, request: _Event) -> str | None:
        if state.doctor is None:
            return "doctor"
        if not request.is_insert and request.id not in state.appointments:
            return "id"
        previous_booking = None if request.is_insert else state.unbook(request.id)
        if request.status in ACTIVE_STATUSES and state.live_at[request.time] > 0:
            if previous_booking:
                state.book(request.id, *previous_booking)
            return "slot_taken"
        state.book(request.id, request.time, request.status)
        return None

    def appointment_delete(self, state: _EmployeeState, request: _Event) -> str | None:
        if request.id not in state.appointments:
            return "id"
        state.unbook(request.id)
        return None

    def procedure_save(self, state: _EmployeeState, request: _Event) -> str | None:
        appointment_id = request.appointment_id
        if state.doctor is None:
            return "doctor"
        if not request.is_insert and request.id not in state.procedures:
            return "id"
        if appointment_id is not None and appointment_id not in state.appointments:
            return "appointment"
        if request.is_insert:
            state.procedures.add(request.id)
            state.rows += 1
        if request.is_insert and appointment_id is not None:
            time, status = state.unbook(appointment_id)
            state.book(
                appointment_id, time, status if status in (CANCELLED, None) else DONE
            )
        return None

    def procedure_delete(self, state: _EmployeeState, request: _Event) -> str | None:
        if request.id not in state.procedures:
            return "id"
        state.procedures.remove(request.id)
        state.rows -= 1
        return None


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
