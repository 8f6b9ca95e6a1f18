"""Repair the structure of chat logs with minimum-cost edits, and audit the repairs.

Conversations are split into segments with a bounded number of messages; most fit in one. For a long conversation,
each segment is reduced to a single transition step, and the same divide-and-conquer search over those steps resolves
the boundary states. Segments are then repaired independently. Text stays in the JVM; the search uses only roles and faults.
"""

import hashlib
import io
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from reelcare.llm.expressions import let
from reelcare.llm.hirschberg import as_one_step, find_min_cost_path
from reelcare.llm.identity import flatten_doc_struct
from reelcare.llm.turn_taking import (
    BLANK,
    CLOSING,
    DELETE,
    DUPLICATE,
    EMPTY,
    FAULTS,
    FINISHED,
    INSERT,
    OTHER_ROLE,
    TRUNCATED,
    EditCosts,
    TurnRepairAutomaton,
)
from reelcare.operators.numbering import number_within
from reelcare.plans.scratch import materialize

# Maximum number of messages per segment, and of segments composed into one step. Must be at least 2.
SEGMENT_LENGTH = 256
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_WHITE_SPACE = " \t\n\v\f\r"
_SEGMENT_KEY = ["conversation", "segment"]
_TRANSITIONS_TYPE = "array<array<bigint>>"
_AUDIT_COUNTS = ("gaps", *FAULTS, "illegal", "cost")
_BATCH_ROWS = 4_096


def repair_conversations(
    messages: DataFrame, costs: EditCosts = EditCosts()
) -> DataFrame:
    """Find the minimum-cost edits that make each conversation valid.

    A valid conversation is either empty or an optional system message followed by user-assistant pairs.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; roles are matched by first letter. The result has one
    row per input or inserted message, sequenced by ``segment`` and ``step``, with the repaired ``role``, the original
    ``given_role``, the ``edit`` (the initial of Keep, Rerole, Delete or Insert), its ``cost`` and the message's first
    ``fault``: ``blank``, ``duplicate`` (same role and text as an earlier message) or ``truncated`` (does not end in one
    of ``.!?``). Blank and duplicate messages are always deleted. Cost ties go to the lexicographically smallest edits.
    Rows whose edit is not ``D`` form the repaired conversations; ``get_repaired_messages`` renumbers them.

    Messages are ordered by turn (nulls first), then role and text. Null text is blank, a null role matches no known
    role, and rows with a null ``conv_id`` form one conversation. Repeated rows count as duplicates. Extra columns are
    passed through. Inserted messages have empty text, a null turn and nulls in the extra columns.
    There is no limit on conversation or text length.
    """
    if min(costs.rerole, costs.delete, costs.insert) < 1 or costs.truncated < 0:
        raise ValueError(
            "edits must cost at least 1, and a truncated message at least 0"
        )
    automaton = TurnRepairAutomaton(costs)
    typed_cols = (
        F.col(name).cast(dtype)
        for name, dtype in (("turn", "bigint"), ("role", "string"), ("text", "string"))
    )
    # Wrap the id in a struct to make the join key null-safe.
    rows = messages.select(
        F.struct("conv_id").alias("conversation"),
        *typed_cols,
        _other_columns().alias("doc"),
    )
    long_conversations = materialize(
        rows.groupBy("conversation").count().where(F.col("count") > SEGMENT_LENGTH)
    )
    single_segment_rows = rows.join(
        long_conversations, "conversation", "left_anti"
    ).selectExpr("*", "0L segment", "false seen", "true closes")
    segments = _aggregate_segments(single_segment_rows).withColumns(
        {"first": F.lit(EMPTY), "last": F.lit(FINISHED)}
    )
    if max_length := long_conversations.agg(F.max("count")).first()[0]:
        split_segments = materialize(
            _aggregate_segments(
                _assign_segments(rows.join(long_conversations, "conversation"))
            )
        )
        compose_udf = _make_rowwise_udf(
            lambda kinds: as_one_step(automaton.steps(kinds.split())), _TRANSITIONS_TYPE
        )
        boundary_states = _resolve_boundary_states(
            split_segments.select(*_SEGMENT_KEY, compose_udf("kinds").alias("moves")),
            _count_segments(max_length),
        )
        segments = segments.unionByName(
            split_segments.join(boundary_states, _SEGMENT_KEY)
        )
    return _compute_segment_edits(segments, automaton)


def get_repaired_messages(edits: DataFrame) -> DataFrame:
    """Drop deleted messages from the output of ``repair_conversations`` and renumber each conversation's turns from 0.

    The result has the input columns plus ``edit``, which can be used to mask inserted messages during training.
    Fully deleted conversations produce no rows. Numbering of long conversations is distributed across tasks.
    """
    message = (
        F.struct("*")
        .dropFields("given_role", "segment", "step", "fault", "cost")
        .alias("message")
    )
    retained_messages = materialize(
        edits.where(F.col("edit") != DELETE).select(
            "conv_id", "segment", "step", message
        )
    )
    numbered_messages = number_within(retained_messages, "conv_id", ["segment", "step"])
    return numbered_messages.select(
        F.col("message").withField("turn", F.expr("row_no - 1")).alias("new")
    ).select("new.*")


def audit_repairs(edits: DataFrame) -> DataFrame:
    """Summarize the output of ``repair_conversations`` as one audit row per conversation.

    ``gaps`` counts missing turn numbers between the first and last turn; ``blank``, ``duplicate`` and ``truncated``
    count faults; and ``illegal`` counts invalid transitions between the original roles. ``audit`` is the sequence of
    edit codes, ``cost`` is their total cost, and ``repaired_sha256`` is the hash of the repaired ``role:text`` lines.
    Partial hashes cannot be merged, so each conversation streams through a single task, using one byte of memory per edit.
    """
    counts_ddl = ", ".join(f"{name} bigint" for name in _AUDIT_COUNTS)
    metrics_schema = StructType.fromDDL(
        f"{counts_ddl}, audit string, repaired_sha256 string"
    )
    schema = StructType([edits.schema["conv_id"], *metrics_schema])
    arrow_schema = to_arrow_schema(schema)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        audits = (
            {"conv_id": conv_id, **_audit_conversation(conv_edits)}
            for conv_id, conv_edits in groupby(rows, itemgetter("conv_id"))
        )
        while output_rows := list(islice(audits, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    sorted_edits = edits.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment", "step"
    )
    audit_input = sorted_edits.select(
        "conv_id", "turn", "given_role", "role", "text", "edit", "fault", "cost"
    )
    return audit_input.mapInArrow(audit_partition, schema)


def _other_columns() -> Column:
    return F.struct("*").dropFields("turn", "role", "text")


def _count_segments(length: int) -> int:
    return -(-length // SEGMENT_LENGTH)


def _assign_segments(rows: DataFrame) -> DataFrame:
    """Assign a ``segment`` to each message of long conversations, and flag duplicates across segments as ``seen``."""
    with_conv_id = rows.withColumn("conv_id", F.col("conversation.conv_id"))
    numbered_messages = number_within(
        with_conv_id,
        "conv_id",
        ["turn", "role", "text", F.col("doc").cast("string")],
        "number",
    )
    numbered_messages = materialize(
        numbered_messages.withColumn(
            "segment", F.expr(f"(number - 1) DIV {SEGMENT_LENGTH}")
        )
    )
    first_occurrences = numbered_messages.groupBy(
        "conversation", "role", F.sha2("text", 256)
    ).agg(F.min("number").alias("number"))
    flagged_messages = numbered_messages.join(
        first_occurrences.selectExpr("conversation", "number", "1 new"),
        ["conversation", "number"],
        "left",
    )
    return flagged_messages.selectExpr(
        "*", "new IS NULL AS seen", "number = count AS closes"
    )


def _aggregate_segments(rows: DataFrame) -> DataFrame:
    """Return one row per segment with its sorted ``messages``, their ``faults`` and a space-separated ``kinds`` string."""

    def sort_key(message: Column) -> Column:
        return message.withField("doc", message["doc"].cast("string"))

    def compare_messages(left: Column, right: Column) -> Column:
        tiebreaker = (
            F.when(sort_key(left) < sort_key(right), -1)
            .when(sort_key(left) > sort_key(right), 1)
            .otherwise(0)
        )
        return (
            F.when(left["turn"] < right["turn"], -1)
            .when(left["turn"] > right["turn"], 1)
            .otherwise(tiebreaker)
        )

    def encode_kind(message: Column, fault: Column) -> Column:
        role_code = F.substring(message["role"], 1, 1)
        return F.concat_ws(
            "", F.when(role_code.isin(*"sua"), role_code).otherwise(OTHER_ROLE), fault
        )

    messages = F.array_sort(
        F.collect_list(F.struct("turn", "role", "text", "seen", "doc")),
        compare_messages,
    )
    segments = rows.groupBy(*_SEGMENT_KEY).agg(
        messages.alias("messages"), F.bool_or("closes").alias("closes")
    )
    kinds = F.concat_ws(
        " ",
        F.zip_with("messages", "faults", encode_kind),
        F.when(F.col("closes"), CLOSING),
    )
    return segments.withColumn("faults", _detect_faults(F.col("messages"))).withColumn(
        "kinds", kinds
    )


def _detect_faults(messages: Column) -> Column:
    def classify_messages(dedup_keys: Column) -> Column:
        def detect_fault(message: Column, index: Column) -> Column:
            last_char = F.right(
                F.rtrim(F.coalesce(message["text"], F.lit("")), F.lit(_WHITE_SPACE)),
                F.lit(1),
            )
            is_duplicate = message["seen"] | (
                F.array_position(dedup_keys, dedup_keys[index]) <= index
            )
            return (
                F.when(last_char == "", BLANK)
                .when(is_duplicate, DUPLICATE)
                .when(~last_char.isin(*".!?"), TRUNCATED)
            )

        return F.transform(messages, detect_fault)

    return let(
        F.transform(
            messages, lambda message: F.struct(message["role"], message["text"])
        ),
        classify_messages,
    )


def _resolve_boundary_states(steps: DataFrame, max_segments: int) -> DataFrame:
    """Compute the ``first`` and ``last`` state of each segment from its transitions in ``moves``.

    ``max_segments`` is an upper bound on the segments per conversation. Segments are processed in groups. If a
    conversation has several groups, each is composed into one step and their boundaries are resolved recursively first.
    """
    groups = steps.groupBy(
        "conversation", F.expr(f"segment DIV {SEGMENT_LENGTH}").alias("run")
    ).agg(
        F.sort_array(F.collect_list(F.struct("segment", "moves")))["moves"].alias(
            "steps"
        )
    )
    groups = groups.withColumnRenamed("run", "segment")
    if max_segments <= SEGMENT_LENGTH:
        groups = groups.withColumns({"first": F.lit(EMPTY), "last": F.lit(FINISHED)})
    else:
        groups = materialize(groups)
        composed_steps = groups.select(
            *_SEGMENT_KEY,
            _make_rowwise_udf(as_one_step, _TRANSITIONS_TYPE)("steps").alias("moves"),
        )
        groups = groups.join(
            _resolve_boundary_states(composed_steps, _count_segments(max_segments)),
            _SEGMENT_KEY,
        )
    state_pairs_udf = _make_rowwise_udf(
        lambda *args: list(pairwise(find_min_cost_path(*args))), "array<array<int>>"
    )
    state_pairs = groups.select(
        *_SEGMENT_KEY, F.posexplode(state_pairs_udf("steps", "first", "last"))
    )
    segment_expr = f"segment * {SEGMENT_LENGTH} + pos AS segment"
    return state_pairs.selectExpr(
        "conversation", segment_expr, "col[0] AS first", "col[1] AS last"
    )


def _compute_segment_edits(
    segments: DataFrame, automaton: TurnRepairAutomaton
) -> DataFrame:
    """Repair each segment between its ``first`` and ``last`` state, returning one row per edit with its message."""
    script_type = "array<struct<index: int, edit: string, role: string, cost: bigint>>"
    repair_udf = _make_rowwise_udf(
        lambda kinds, *states: automaton.repair(kinds.split(), *states),
        script_type,
        remembered=_BATCH_ROWS,
    )

    def attach_message(edit: Column) -> Column:
        index = F.when(edit["edit"] != INSERT, edit["index"])
        return edit.withField("message", F.get("messages", index)).withField(
            "fault", F.get("faults", index)
        )

    with_edit_scripts = segments.withColumn(
        "script", repair_udf("kinds", "first", "last")
    )
    edits = with_edit_scripts.select(
        *_SEGMENT_KEY,
        F.posexplode(F.transform("script", attach_message)).alias("step", "made"),
    )
    output_cols = {
        "conv_id": F.col("conversation.conv_id"),
        "turn": F.col("message.turn"),
        "role": F.coalesce("role", "message.role"),
        "text": F.when(F.col("edit") == INSERT, "").otherwise(F.col("message.text")),
        "given_role": F.col("message.role"),
        **{name: F.col(name) for name in ("segment", "step", "edit", "fault", "cost")},
    }
    return flatten_doc_struct(
        edits.select(*_SEGMENT_KEY, "step", "made.*", "made.message.doc"), output_cols
    )


def _make_rowwise_udf(
    func: Callable, return_type: str, remembered: int = 0
) -> Callable[..., Column]:
    """Wrap ``func`` as a row-wise Arrow UDF.

    ``remembered`` is the size of an optional per-task LRU cache, useful because most conversations share a structure.
    """
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        row_func = lru_cache(remembered)(func) if remembered else func
        for batch in batches:
            yield pa.array(
                [row_func(*row.values()) for row in batch.to_pylist()], arrow_type
            )

    return lambda *columns: F.arrow_udf(process_batches, data_type)(F.struct(*columns))


def _audit_conversation(edits: Iterable[dict]) -> dict:
    counts = Counter(dict.fromkeys(_AUDIT_COUNTS, 0))
    edit_codes = io.StringIO()
    digest = hashlib.sha256()
    separator = ""
    prev_turn = None
    prev_role_code = None
    for edit in edits:
        edit_codes.write(edit["edit"])
        counts["cost"] += edit["cost"]
        if edit["edit"] != DELETE:
            digest.update(f"{separator}{edit['role']}:{edit['text']}".encode())
            separator = "\n"
        if edit["edit"] != INSERT:
            role_code = (edit["given_role"] or OTHER_ROLE)[0]
            counts["illegal"] += (
                prev_role_code is not None
                and prev_role_code + role_code not in VALID_ROLE_TRANSITIONS
            )
            counts["gaps"] += (
                0 if prev_turn is None else max(edit["turn"] - prev_turn - 1, 0)
            )
            prev_turn = edit["turn"]
            prev_role_code = role_code
        if edit["fault"]:
            counts[edit["fault"]] += 1
    counts["gaps"] = min(counts["gaps"], 2**63 - 1)
    return {
        **counts,
        "audit": edit_codes.getvalue(),
        "repaired_sha256": digest.hexdigest(),
    }
