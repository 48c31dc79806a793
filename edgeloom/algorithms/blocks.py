"""Block matrix representation of a graph, for algorithms where most nodes send messages in every iteration.

Nodes are indexed in id order and assigned to blocks round-robin. Arcs are partitioned by target, or by source if the
target is a hub, so hubs don't skew block sizes. A *message* from one block to another is a single row of arrays in a
fixed order. It needs no keys and holds each node's value once, however many of the node's arcs are in that block.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from edgeloom.algorithms.topology import Topology
from edgeloom.functions.columns import union_all
from edgeloom.operators.edges import symmetrize
from edgeloom.operators.ordering import block_layout, number_rows
from edgeloom.operators.skew import hint_shuffle_hash_if_medium
from edgeloom.storage.scratch import snapshot

Arrays = dict[str, np.ndarray]

# Messages received by a block, keyed by kind and then by sender.
Inbox = dict[str, dict[int, Arrays]]

BLOCK_ARCS = 1 << 22
HUB_BLOCK_FRACTION = 1 / 8
HUB_SAMPLE_HITS = 16

_MESSAGE_DDL = "block int, kind string, sender int, header string, data binary, figures array<double>"
_MESSAGE_TYPES = [
    pa.int32(),
    pa.string(),
    pa.int32(),
    pa.string(),
    pa.binary(),
    pa.list_(pa.float64()),
]
_MESSAGE_SCHEMA = pa.schema(
    zip(["block", "kind", "sender", "header", "data", "figures"], _MESSAGE_TYPES)
)


def _downcast(values: np.ndarray) -> np.ndarray:
    """Downcast to the smallest unsigned dtype that fits, if all values are integers in [0, 2**32)."""
    if (
        not values.size
        or not 0 <= values.min() <= (max_value := values.max()) < 1 << 32
    ):
        return values
    downcast = values.astype(np.min_scalar_type(int(max_value)))
    return (
        downcast
        if values.dtype.kind != "f" or np.array_equal(downcast, values)
        else values
    )


def _encode(arrays: Arrays) -> dict:
    header, chunks = [], []
    for name, values in arrays.items():
        stored = _downcast(values)
        chunks.append(pa.compress(stored.tobytes(), "zstd", asbytes=True))
        header.append(
            (
                name,
                values.dtype.str,
                stored.dtype.str,
                values.shape,
                stored.nbytes,
                len(chunks[-1]),
            )
        )
    metrics = [float(value) for value in arrays.get("figures", [])]
    return {"header": json.dumps(header), "data": b"".join(chunks), "figures": metrics}


def _decode(header: str, data: pa.Buffer) -> Arrays:
    arrays, offset = {}, 0
    for name, dtype, stored_dtype, shape, raw_size, compressed_size in json.loads(
        header
    ):
        raw = pa.decompress(data.slice(offset, compressed_size), raw_size, "zstd")
        offset = offset + compressed_size
        arrays[name] = np.frombuffer(raw, stored_dtype).astype(dtype).reshape(shape)
    return arrays


def _encode_messages(
    sender: int, messages: Iterable[tuple[int, str, Arrays]]
) -> pa.Table:
    rows = [
        {"block": block, "kind": kind, "sender": sender, **_encode(arrays)}
        for block, kind, arrays in messages
    ]
    return pa.Table.from_pylist(rows, _MESSAGE_SCHEMA)


def _decode_inbox(*tables: pa.Table) -> Inbox:
    inbox = defaultdict(dict)
    for table in tables:
        for kind, sender, header, data in zip(
            *[table[name] for name in ("kind", "sender", "header", "data")]
        ):
            inbox[kind.as_py()][sender.as_py()] = _decode(
                header.as_py(), data.as_buffer()
            )
    return inbox


def _concat_messages(messages: dict[int, Arrays]) -> Arrays:
    ordered = [messages[sender] for sender in sorted(messages)]
    return (
        {
            name: np.concatenate([msg.pop(name) for msg in ordered])
            for name in list(ordered[0])
        }
        if ordered
        else {}
    )


def _by_block(indices: np.ndarray, n_blocks: int) -> Iterator[tuple[int, np.ndarray]]:
    """Group nodes by block, yielding each non-empty block and the positions of its nodes in ``indices``."""
    block_ids = (indices % n_blocks).astype(np.min_scalar_type(n_blocks))
    groups = np.split(
        np.argsort(block_ids, kind="stable"), np.cumsum(np.bincount(block_ids))
    )
    return ((block, group) for block, group in enumerate(groups) if group.size)


def _group_by_block(df: DataFrame, n_blocks: int):
    return df.repartitionById(n_blocks, "block").groupBy("block")


def take(arrays: Arrays, positions: np.ndarray, names: Iterable[str] = ()) -> Arrays:
    """Select ``positions`` from the named arrays, or from all arrays if ``names`` is empty."""
    return {name: arrays[name][positions] for name in names or arrays}


def count_by_row_and_key(
    rows: np.ndarray, keys: np.ndarray, weights: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return the distinct (row, key) pairs in ascending order, each with its count or total weight."""
    shift = int(keys.max(initial=0)).bit_length()
    packed_keys = rows.astype(np.int64) << shift | keys
    if weights is None:
        packed_keys, totals = np.unique(packed_keys, return_counts=True)
    else:
        packed_keys, inverse = np.unique(packed_keys, return_inverse=True)
        totals = np.bincount(inverse, weights).astype(weights.dtype)
    return packed_keys >> shift, packed_keys & ((1 << shift) - 1), totals


def row_argmax_mask(rows: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first highest-scoring entry of each row. ``rows`` must be sorted ascending."""
    starts = np.flatnonzero(np.diff(rows, prepend=-1))
    max_indices = np.flatnonzero(
        scores
        == np.repeat(
            np.maximum.reduceat(scores, starts), np.diff(starts, append=len(rows))
        )
    )
    mask = np.zeros(len(rows), bool)
    mask[max_indices[np.diff(rows[max_indices], prepend=-1) > 0]] = True
    return mask


def block_metric(index: int = 0) -> Column:
    """Return one metric from a block state's ``figures`` column, for aggregation across blocks."""
    return col("figures")[index]


@dataclass(frozen=True)
class Blocks:
    """A graph partitioned into ``count`` blocks.

    ``nodes`` maps each ``id`` to an ``index``. A node belongs to block ``index % count``, where its local index
    (``place``) is ``index // count``. A *state* is a DataFrame with one message row per block.
    """

    count: int
    nodes: DataFrame
    routes: DataFrame
    arcs: DataFrame

    def _packed(
        self, df: DataFrame, kind: str, prepare_fn: Callable[[Arrays], Arrays]
    ) -> DataFrame:
        n_blocks = self.count

        def pack_block(key: tuple, table: pa.Table) -> pa.Table:
            table = table.drop_columns("block").sort_by("index")
            arrays = {name: table[name].to_numpy() for name in table.column_names}
            arrays["place"] = arrays.pop("index") // n_blocks
            return _encode_messages(-1, [(key[0].as_py(), kind, prepare_fn(arrays))])

        with_block = df.withColumn("block", (col("index") % n_blocks).cast("int"))
        return _group_by_block(with_block, n_blocks).applyInArrow(
            pack_block, _MESSAGE_DDL
        )

    def pack(
        self, df: DataFrame, prepare_fn: Callable[[Arrays], Arrays] = dict
    ) -> DataFrame:
        """Pack numeric columns into a state. ``prepare_fn`` gets each block sorted, with ``place`` instead of ``index``."""

        def build_state(arrays: Arrays) -> Arrays:
            return {
                name: values
                for name, values in prepare_fn(arrays).items()
                if name != "place"
            }

        return self._packed(df, "state", build_state)

    def address(self, df: DataFrame) -> DataFrame:
        """Convert rows keyed by ``index`` to messages in the format returned by :meth:`gather`."""
        return self._packed(
            df,
            "found",
            lambda arrays: arrays | {"place": np.diff(arrays["place"], prepend=0)},
        )

    def unpack(
        self,
        state: DataFrame,
        columns_ddl: str,
        select_fn: Callable[[Arrays], Arrays] = dict,
    ) -> DataFrame:
        """Unpack a state into rows of ``index`` and the ``columns_ddl`` columns returned by ``select_fn``.

        If ``select_fn`` returns a ``place`` array, only those nodes are included; otherwise all nodes are.
        """
        n_blocks = self.count
        spark_schema = StructType.fromDDL(f"index bigint, {columns_ddl}")
        arrow_schema = to_arrow_schema(spark_schema)

        def unpack_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, header, data in zip(
                    batch["block"], batch["header"], batch["data"]
                ):
                    arrays = select_fn(_decode(header.as_py(), data.as_buffer()))
                    local_indices = arrays.get(
                        "place", np.arange(len(arrays[arrow_schema.names[1]]))
                    )
                    arrays["index"] = local_indices * n_blocks + block.as_py()
                    yield pa.record_batch(
                        [
                            pa.array(arrays[field.name], field.type)
                            for field in arrow_schema
                        ],
                        arrow_schema,
                    )

        # Hint a sort-merge join, or the planner would estimate the size from the packed messages and broadcast.
        return state.mapInArrow(unpack_batches, spark_schema).hint("merge")

    def only(self, state: DataFrame, *names: str) -> DataFrame:
        """Project a state onto the named arrays to avoid shuffling the rest."""

        def project_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, header, data in zip(
                    batch["block"].to_pylist(), batch["header"], batch["data"]
                ):
                    arrays = _decode(header.as_py(), data.as_buffer())
                    yield from _encode_messages(
                        block,
                        [(block, "state", {name: arrays[name] for name in names})],
                    ).to_batches()

        return state.mapInArrow(project_batches, _MESSAGE_DDL)

    def indexed(self, df: DataFrame) -> DataFrame:
        return df.join(self.nodes, "id").drop("id")

    def named(self, df: DataFrame) -> DataFrame:
        return self.nodes.join(df, "index").drop("index")

    def gather(
        self,
        state: DataFrame,
        select_fn: Callable[[Arrays, np.ndarray], Arrays],
        combine_fn: Callable[[Arrays, Arrays, Arrays], Arrays],
        target_input: (
            tuple[DataFrame, Callable[[Arrays, np.ndarray], Arrays]] | None
        ) = None,
        split: Callable[[Arrays, np.ndarray], Arrays] = take,
    ) -> DataFrame:
        """Send source node state to the arc blocks, apply ``combine_fn``, and return its output as messages to nodes.

        ``select_fn`` extracts the state of the nodes at the given local indices. ``target_input`` is an optional
        (state, selector) pair that does the same for target nodes. ``combine_fn`` receives a block's arcs and the
        selected state of their ``sources`` and ``targets``. It returns entries keyed by ``index``, which ``split``
        slices by destination block. An arc's ``column`` and ``row`` index into ``sources`` and ``targets``
        respectively. A target flagged as a ``hub`` also has arcs in other blocks.
        """
        n_blocks = self.count

        def route_state(
            endpoint: str,
            state_df: DataFrame,
            selector: Callable[[Arrays, np.ndarray], Arrays],
        ) -> DataFrame:
            def send(key: tuple, state_table: pa.Table, routes: pa.Table) -> pa.Table:
                inbox = _decode_inbox(state_table, routes)
                block_state = _concat_messages(inbox["state"])
                block_routes = inbox[endpoint].items()
                return _encode_messages(
                    key[0].as_py(),
                    (
                        (dst, endpoint, selector(block_state, np.cumsum(route["gaps"])))
                        for dst, route in block_routes
                    ),
                )

            routes = self.routes.where(col("kind") == endpoint).toDF(
                *_MESSAGE_SCHEMA.names
            )
            return (
                _group_by_block(state_df, n_blocks)
                .cogroup(routes.groupBy("block"))
                .applyInArrow(send, _MESSAGE_DDL)
            )

        def combine_block(key: tuple, messages: pa.Table, layout: pa.Table) -> pa.Table:
            inbox = _decode_inbox(messages, layout)
            arcs = _concat_messages(inbox["arcs"])
            arcs |= {
                endpoint: np.cumsum(arcs[endpoint])
                for endpoint in ("sources", "targets")
            }
            arcs["row"] = np.repeat(np.arange(len(arcs["targets"])), arcs["n_arcs"])
            entries = combine_fn(
                arcs,
                _concat_messages(inbox["sources"]),
                _concat_messages(inbox["targets"]),
            )
            indices = entries.pop("index")
            groups = (
                (dst, group, np.diff(indices[group] // n_blocks, prepend=0))
                for dst, group in _by_block(indices, n_blocks)
            )
            replies = (
                (dst, "found", split(entries, group) | {"place": deltas})
                for dst, group, deltas in groups
            )
            return _encode_messages(key[0].as_py(), replies)

        messages = union_all(
            [
                route_state("sources", state, select_fn),
                *([route_state("targets", *target_input)] if target_input else []),
            ]
        )
        arcs = self.arcs.toDF(*_MESSAGE_SCHEMA.names).groupBy("block")
        return (
            _group_by_block(messages, n_blocks)
            .cogroup(arcs)
            .applyInArrow(combine_block, _MESSAGE_DDL)
        )

    def update(
        self,
        state: DataFrame,
        gathered: DataFrame,
        update_fn: Callable[[Arrays, Arrays], Arrays],
    ) -> DataFrame:
        """Return the next state by applying ``update_fn`` to each block's state and its gathered messages, if any."""

        def update_block(key: tuple, messages: pa.Table) -> pa.Table:
            inbox = _decode_inbox(messages)
            block = key[0].as_py()
            for msg in inbox["found"].values():
                msg["place"] = np.cumsum(msg["place"])
            return _encode_messages(
                block,
                [
                    (
                        block,
                        "state",
                        update_fn(
                            _concat_messages(inbox["state"]),
                            _concat_messages(inbox["found"]),
                        ),
                    )
                ],
            )

        return _group_by_block(state.union(gathered), self.count).applyInArrow(
            update_block, _MESSAGE_DDL
        )


def _build_block_layout(arcs: DataFrame, n_blocks: int) -> DataFrame:
    """Build each block's arc arrays and the routing tables for their endpoints. Index lists are delta-encoded."""

    def build_layout(key: tuple, table: pa.Table) -> pa.Table:
        block = key[0].as_py()
        layout = {}
        positions = {}
        messages = []
        for endpoint, name in (("source", "sources"), ("target", "targets")):
            local_indices, block_ids = np.divmod(
                table[endpoint].to_numpy() >> 1, n_blocks
            )
            stride = int(local_indices.max()) + 1
            unique_keys, positions[endpoint] = np.unique(
                block_ids * stride + local_indices, return_inverse=True
            )
            indices = unique_keys % stride * n_blocks + unique_keys // stride
            layout[name] = np.diff(indices, prepend=0)
            for owner, group in _by_block(indices, n_blocks):
                messages.append(
                    (
                        owner,
                        name,
                        {"gaps": np.diff(indices[group] // n_blocks, prepend=0)},
                    )
                )
        order = np.argsort(
            positions["target"] * len(layout["sources"]) + positions["source"]
        )
        layout["column"] = positions["source"][order].astype(np.int32)
        layout["n_arcs"] = np.bincount(positions["target"])
        layout["hub"] = (
            np.bincount(positions["target"], table["target"].to_numpy() & 1) > 0
        )
        if "weight" in table.column_names:
            layout["weight"] = table["weight"].to_numpy()[order].astype(np.int64)
        if "length" in table.column_names:
            layout["length"] = table["length"].to_numpy()[order]
        return _encode_messages(block, [(block, "arcs", layout), *messages])

    with_block = arcs.withColumn(
        "block",
        expr(f"int(shiftright(if(target % 2 = 1, source, target), 1) % {n_blocks})"),
    )
    return _group_by_block(with_block, n_blocks).applyInArrow(
        build_layout, _MESSAGE_DDL
    )


@contextmanager
def in_blocks(
    graph: Topology,
    directed: bool,
    weighted: bool = False,
    cost: int = 1,
    with_lengths: bool = False,
) -> Iterator[Blocks]:
    """Partition and cache a graph. A higher per-arc memory ``cost`` gives smaller blocks. Weights must be integers."""
    spark = graph.nodes.sparkSession
    size = graph.n_arcs + graph.n_nodes
    parallelism = min(
        block_layout(spark, size)[1], spark.sparkContext.defaultParallelism
    )
    n_blocks = max(
        1,
        min(
            graph.n_nodes,
            parallelism * math.ceil(size * cost / BLOCK_ARCS / parallelism),
        ),
    )
    sample_fraction = min(
        1.0, HUB_SAMPLE_HITS * n_blocks / (HUB_BLOCK_FRACTION * max(1, size))
    )
    hits = graph.arcs.selectExpr("target AS id", "1 AS hit").sample(
        sample_fraction, seed=0
    )
    hits_by_node = union_all([graph.nodes.select("id"), hits]).groupBy("id")
    nodes = number_rows(
        hits_by_node.agg((F.count("hit") >= HUB_SAMPLE_HITS).alias("hub")),
        ["id"],
        "index",
    ).df
    # Encode each endpoint as 2 * index, with the low bit set for hubs.
    codes = hint_shuffle_hash_if_medium(
        nodes.selectExpr("id", "2 * index + int(hub) AS code"), graph.n_nodes
    )
    encoded_arcs = (graph if directed else graph.over(graph.links())).with_ends(
        codes, packed=not with_lengths
    )
    value_cols = ["weight"] * weighted + ["double(length) AS length"] * with_lengths
    arcs = encoded_arcs.selectExpr(
        "source_code AS source", "target_code AS target", *value_cols
    )
    layout = snapshot(
        _build_block_layout(arcs if directed else symmetrize(arcs), n_blocks)
    )
    cached = [
        layout.df.where(f"kind {op} 'arcs'")
        .repartitionById(n_blocks, "block")
        .persist()
        for op in ("!=", "=")
    ]
    try:
        # The planner only uses a cached table's partitioning once the cache is materialized.
        for table in cached:
            table.count()
        yield Blocks(n_blocks, nodes.select("id", "index"), *cached)
    finally:
        for table in cached:
            table.unpersist()
        layout.discard()
