"""Per-shard corpus processing and key aggregation across shards.

Texts are shuffled once into shards of bounded size. Every pass of a query reuses that shuffle, so
only keys and intermediate results are exchanged between passes. As in any partial aggregation,
each shard emits a key once regardless of its frequency, which limits skew from hot keys.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlight.llm.arrays import run_start_mask, to_list_array

SHARD_BYTES = 4 << 20
NULL_ID_SENTINEL = np.iinfo(np.int64).max

# Per-row overhead added to the text size, so that shards of empty texts are also bounded.
_ROW_BYTES = 64
_KEYS_PER_BUCKET = 1 << 20
_KEY_VALUE_SCHEMA = "shard int, bucket int, key array<int>, value array<bigint>"

Columns = dict[str, pa.Array | pa.ChunkedArray | np.ndarray]


def make_table_builder(schema: str | StructType) -> Callable[[Columns], pa.Table]:
    """Return a function that builds an Arrow table by selecting and casting the columns in ``schema``."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    return lambda columns: pa.table(
        {name: columns[name] for name in arrow_schema.names}
    ).cast(arrow_schema)


def get_row_ids(rows: pa.Table) -> np.ndarray:
    """Return a shard's row ids, replacing nulls with a sentinel that sorts last."""
    return rows["id"].fill_null(NULL_ID_SENTINEL).to_numpy()


def pack_rows(
    address: dict[str, np.ndarray | int], **values: pa.Array | np.ndarray
) -> Columns:
    """Group by the ``address`` columns and collect the values into lists, which are much cheaper to shuffle."""
    key_columns = dict(zip(address, np.broadcast_arrays(*address.values())))
    order = np.lexsort(list(key_columns.values()))
    group_starts = np.flatnonzero(
        np.logical_or.reduce(
            [run_start_mask(keys[order]) for keys in key_columns.values()]
        )
    )
    offsets = np.append(group_starts, len(order))
    list_columns = {
        name: to_list_array(column.take(order), offsets)
        for name, column in values.items()
    }
    return {
        name: keys[order[group_starts]] for name, keys in key_columns.items()
    } | list_columns


def unpack_rows(rows: pa.Table) -> pa.Table:
    """Explode packed rows into one row per entry."""
    list_columns = [field.name for field in rows.schema if pa.types.is_list(field.type)]
    parent_indices = pc.list_parent_indices(rows[list_columns[0]])
    return pa.table(
        {
            name: (
                pc.list_flatten(rows[name])
                if name in list_columns
                else rows[name].take(parent_indices)
            )
            for name in rows.column_names
        }
    )


class Shards:
    """Rows with a bigint ``id`` and a ``text``, hash-partitioned by id into shards of about ``shard_bytes``."""

    def __init__(self, df: DataFrame, shard_bytes: int = SHARD_BYTES):
        row_size = (
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + _ROW_BYTES
        )
        self.total_bytes = df.agg(F.sum(row_size)).first()[0] or 0
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        self.count = max(parallelism, math.ceil(self.total_bytes / shard_bytes))
        self._rows = df.withColumn(
            "shard", self.shard_of(F.coalesce("id", F.xxhash64("text")))
        )

    def shard_of(self, row_id: Column) -> Column:
        """Return the shard number for a row id."""
        return F.pmod(F.xxhash64(row_id), F.lit(self.count)).cast("int")

    def apply(
        self,
        func: Callable[..., Columns],
        schema: str | StructType,
        **side_inputs: DataFrame,
    ) -> DataFrame:
        """Call ``func(shard, rows, **side_inputs)`` on each shard, with rows in a deterministic order.

        Each side input must have a ``shard`` column, and ``func`` receives only the rows for its shard.
        """
        build_table = make_table_builder(schema)
        input_names = list(side_inputs)

        def process_shard(
            key: tuple, rows: pa.Table, side_rows: pa.Table | None
        ) -> pa.Table:
            side_tables = {
                name: pa.Table.from_struct_array(
                    side_rows[name].drop_null().combine_chunks()
                )
                for name in input_names
            }
            sorted_rows = rows.sort_by([("id", "ascending"), ("text", "ascending")])
            return build_table(func(key[0].as_py(), sorted_rows, **side_tables))

        by_shard = self._rows.groupBy("shard")
        if not side_inputs:
            return by_shard.applyInArrow(
                lambda key, rows: process_shard(key, rows, None), schema
            )
        tagged_dfs = [
            df.select("shard", F.struct(*df.drop("shard").columns).alias(name))
            for name, df in side_inputs.items()
        ]
        side_inputs_df = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            tagged_dfs,
        )
        return by_shard.cogroup(side_inputs_df.groupBy("shard")).applyInArrow(
            process_shard, schema
        )


@dataclass(frozen=True)
class KeyAggregator:
    """Aggregates values by 64-bit key across shards, and sends each shard the totals for its keys.

    ``combine`` is the aggregate function and ``nothing`` its identity value. Keys are shuffled as a
    bucket plus their low 32 bits, so about one key in four thousand collides with another. Use the
    totals only for candidate selection, never as exact results.
    """

    expected_keys: float
    combine: np.ufunc = np.add
    nothing: int = 0

    def compute(
        self,
        shards: Shards,
        entries_of: Callable[..., tuple[np.ndarray, np.ndarray | int]],
        answer: Callable[
            [np.ndarray, np.ndarray], np.ndarray
        ] = lambda keys, totals: totals,
        **side_inputs: DataFrame,
    ) -> DataFrame:
        """Aggregate ``entries_of(rows, **side_inputs)`` by key, as a side input for the shards with each key.

        ``answer`` maps a bucket's ascending 32-bit keys and their totals to the results sent back to
        the shards. Results equal to ``nothing`` are omitted.
        """
        build_table = make_table_builder(_KEY_VALUE_SCHEMA)

        def aggregate_shard(
            shard: int, rows: pa.Table, **side_tables: pa.Table
        ) -> Columns:
            keys, values = entries_of(rows, **side_tables)
            slots, totals, _ = self._aggregate(self._slots(keys), values)
            return pack_rows(
                {"shard": shard, "bucket": slots >> 32},
                key=slots.astype(np.int32),
                value=totals,
            )

        def merge_partials(partials: pa.Table) -> pa.Table:
            entries = {
                name: values.to_numpy()
                for name, values in zip(partials.column_names, unpack_rows(partials))
            }
            keys, totals, inverse = self._aggregate(entries["key"], entries["value"])
            results = answer(keys, totals)[inverse]
            emit_indices = np.flatnonzero(results != self.nothing)
            group_keys = {
                "shard": entries["shard"][emit_indices],
                "bucket": entries["bucket"][emit_indices],
            }
            return build_table(
                pack_rows(
                    group_keys,
                    key=entries["key"][emit_indices],
                    value=results[emit_indices],
                )
            )

        return (
            shards.apply(aggregate_shard, _KEY_VALUE_SCHEMA, **side_inputs)
            .groupBy("bucket")
            .applyInArrow(merge_partials, _KEY_VALUE_SCHEMA)
        )

    def look_up(self, results: pa.Table, keys: np.ndarray) -> np.ndarray:
        """Look up each key in a shard's ``compute`` results, defaulting to ``nothing``."""
        entries = unpack_rows(results)
        slots = entries["bucket"].to_numpy().astype(np.int64) << 32 | entries[
            "key"
        ].to_numpy().view(np.uint32)
        indices = pc.index_in(self._slots(keys), pa.array(slots)).fill_null(len(slots))
        return np.append(entries["value"].to_numpy(), self.nothing)[indices.to_numpy()]

    def _aggregate(
        self, keys: np.ndarray, values: np.ndarray | int
    ) -> tuple[np.ndarray, ...]:
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        totals = np.full(len(unique_keys), self.nothing, np.int64)
        self.combine.at(totals, inverse, values)
        return unique_keys, totals, inverse

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        low_mask = np.uint64(0xFFFFFFFF)
        n_buckets = max(8, math.ceil(self.expected_keys / _KEYS_PER_BUCKET))
        return (
            (keys >> np.uint64(32)) * np.uint64(n_buckets) & ~low_mask | keys & low_mask
        ).view(np.int64)
