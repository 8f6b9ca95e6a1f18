"""Corpus-wide aggregation of each block's keys: a group-by and a join back, on packed arrays.

A block sends each distinct key once, so even a hot key found in a third of all documents costs at most one
entry per block. Keys are hashes, and their leading bits partition them evenly into bounded-size shards.
Responses preserve request order, so they omit the keys. When there are too many shards for a block to send
each a reasonably large array, intermediate relays first merge requests from many blocks, as in a tree aggregate.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcare.llm.arrays import (
    KEY_BITS,
    lengths_to_offsets,
    pack,
    mark_run_starts,
    sort_keys,
    unpack,
)
from reelcare.plans.sizing import get_shuffle_partitions

KEYS_PER_SHARD = 1 << 20
# Small inputs are still spread over up to this many shards to maintain parallelism.
FEW_SHARDS = 64
FAN_OUT_BITS = 12

REQUEST_SCHEMA = "block bigint, shard bigint, payload binary"
RESPONSE_SCHEMA = f"{REQUEST_SCHEMA}, figures array<double>"

Columns = list[np.ndarray]


@dataclass(frozen=True)
class ShardedAggregator:
    """Aggregates values by key across ``2 ** bits`` shards, routing on at most ``hop_bits`` more key bits per hop."""

    bits: int
    hop_bits: int

    def ask(self, block: int, keys: np.ndarray, *values: np.ndarray) -> dict:
        """Build ``REQUEST_SCHEMA`` rows for a block's sorted distinct keys and their values. Runs on executors."""
        return _build_requests(block, keys, values, min(self.bits, self.hop_bits))

    def answer(
        self,
        requests: DataFrame,
        reducers: Sequence[np.ufunc] = (np.add,),
        finish: Callable[
            [int, Columns], tuple[Columns, Sequence[float]]
        ] = lambda shard, totals: (totals, ()),
    ) -> DataFrame:
        """Reduce each value column by key and route the results back to the requesting blocks.

        ``finish`` receives a shard's totals in key order. It returns the response columns and any
        per-shard metrics for ``grand_totals`` to sum.
        """

        def aggregate_shard(shard_requests: pa.Table) -> pa.Table:
            merged = _MergedRequests(shard_requests)
            columns, metrics = finish(
                shard_requests["shard"][0].as_py(), merged.totals(reducers)
            )
            return merged.answers(
                columns, np.ones(len(merged.keys), dtype=bool), metrics
            )

        def route(hop_requests: DataFrame, bits: int) -> DataFrame:
            if bits >= self.bits:
                return hop_requests.groupBy("shard").applyInArrow(
                    aggregate_shard, RESPONSE_SCHEMA
                )
            next_bits = min(self.bits, bits + self.hop_bits)
            relays_per_shard = 1 << (self.bits - bits)

            def forward_requests(relay_requests: pa.Table) -> pa.Table:
                merged = _MergedRequests(relay_requests)
                return pa.table(
                    _build_requests(
                        relay_requests["relay"][0].as_py(),
                        merged.keys,
                        merged.totals(reducers),
                        next_bits,
                    )
                )

            def scatter_responses(
                relay_requests: pa.Table, responses: pa.Table
            ) -> pa.Table:
                rows = responses.to_pylist()
                *totals, is_owned = read_responses(rows, 0)
                metrics = map(
                    sum, zip(*(row["figures"] for row in rows if row["figures"]))
                )
                return _MergedRequests(relay_requests).answers(
                    totals, is_owned, metrics
                )

            relay_id = F.col("shard") * relays_per_shard + F.pmod(
                F.xxhash64("block"), F.lit(relays_per_shard)
            )
            by_relay = hop_requests.withColumn("relay", relay_id).groupBy(
                F.col("relay")
            )
            relay_responses = route(
                by_relay.applyInArrow(forward_requests, REQUEST_SCHEMA), next_bits
            )
            return by_relay.cogroup(
                relay_responses.groupBy(F.col("block"))
            ).applyInArrow(scatter_responses, RESPONSE_SCHEMA)

        return route(requests, self.hop_bits)


def build_aggregator(spark: SparkSession, keys: int) -> ShardedAggregator:
    """Create an aggregator sized for at most ``keys`` keys in total across all blocks."""
    num_shards = max(
        -(-keys // KEYS_PER_SHARD), min(get_shuffle_partitions(spark), FEW_SHARDS)
    )
    return ShardedAggregator((num_shards - 1).bit_length(), FAN_OUT_BITS)


def read_responses(rows: list[dict], num_columns: int) -> Columns:
    """Decode a block's responses into ``num_columns`` columns of totals, followed by a key ownership mask.

    Runs on executors. Every key is owned by exactly one of the blocks that contain it.
    """
    parts = [
        unpack(row["payload"]) for row in sorted(rows, key=lambda row: row["shard"])
    ]
    *totals, is_owned = (
        map(np.concatenate, zip(*parts))
        if parts
        else np.zeros((num_columns + 1, 0), dtype=np.int64)
    )
    return [*totals, is_owned.astype(bool)]


def grand_totals(answers: DataFrame, num_metrics: int) -> list[float]:
    """Sum each of the ``num_metrics`` per-shard metrics across all shards."""
    return list(
        answers.selectExpr(
            *(f"coalesce(sum(get(figures, {i})), 0)" for i in range(num_metrics))
        ).first()
    )


def _build_requests(
    sender: int, keys: np.ndarray, values: Sequence[np.ndarray], bits: int
) -> dict:
    shard_ids = keys >> (KEY_BITS - bits)
    starts = np.flatnonzero(mark_run_starts(shard_ids))
    payloads = [
        pack(
            np.diff(keys[start:end], prepend=0),
            *(column[start:end] for column in values),
        )
        for start, end in pairwise([*starts, len(keys)])
    ]
    return {
        "block": np.full(len(starts), sender),
        "shard": shard_ids[starts],
        "payload": payloads,
    }


class _MergedRequests:
    """The requests received by one shard or relay, merged by key."""

    def __init__(self, requests: pa.Table):
        # The first requester of a key owns it. Using a different order in each shard spreads ownership evenly.
        self.rows = sorted(
            requests.to_pylist(),
            key=lambda row: (hash((row["shard"], row["block"], 0)), row["block"]),
        )
        key_deltas, *self.values = zip(
            *(unpack(row.pop("payload")) for row in self.rows)
        )
        self.offsets = lengths_to_offsets([len(part) for part in key_deltas])
        sorted_keys, self.order = sort_keys(
            np.concatenate([np.cumsum(part) for part in key_deltas])
        )
        self.starts = np.flatnonzero(mark_run_starts(sorted_keys))
        self.keys = sorted_keys[self.starts]

    def totals(self, reducers: Sequence[np.ufunc]) -> Columns:
        columns = (np.concatenate(parts)[self.order] for parts in self.values)
        return [
            reducer.reduceat(column, self.starts)
            for reducer, column in zip(reducers, columns, strict=True)
        ]

    def answers(
        self, totals: Columns, is_owned: np.ndarray, metrics: Iterable[float]
    ) -> pa.Table:
        key_indices = np.empty_like(self.order)
        owner_mask = np.zeros(len(self.order), dtype=bool)
        key_indices[self.order] = np.repeat(
            np.arange(len(self.keys)), np.diff(self.starts, append=len(self.order))
        )
        owner_mask[self.order[self.starts[is_owned]]] = True
        rows = []
        for row, (start, end) in zip(self.rows, pairwise(self.offsets)):
            payload = pack(
                *(column[key_indices[start:end]] for column in totals),
                owner_mask[start:end],
            )
            rows.append(
                {"block": row["block"], "shard": row["shard"], "payload": payload}
            )
        metrics_column = pa.array(
            [list(map(float, metrics)), *[None] * (len(rows) - 1)],
            pa.list_(pa.float64()),
        )
        return pa.Table.from_pylist(rows).append_column("figures", metrics_column)
