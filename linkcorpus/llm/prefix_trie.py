"""The trie of all conversation beginnings, to share work between conversations that start alike.

Turns are two 64-bit hashes each. Conversations are sorted by their turns over all
tasks. A shard of neighbours becomes a matrix with one row per conversation, padded
at the end. Where a row differs from the one above it, in this column or an earlier
one, a node of the trie starts, and sums between starts describe all nodes of a
depth at once. Only nodes on the way to a shard's first or last row can reach into
other shards. Those two ways go on as rows of a much smaller table, which is treated
the same way until it fits one shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkcorpus.config import scratch_path
from linkcorpus.llm.hashing import mix

# Entries of a shard's matrix, counted as rows times deepest row; a shard has some rows at least.
CELLS, ROWS = 400_000, 64

_PAD = np.iinfo(np.int64).min
_NONE = np.iinfo(np.int64).max
_EMPTY = hashlib.sha256(b"").hexdigest()
# What a row adds to the nodes on its way: conversations, smallest id, and what is settled below them.
SUMS = ("members", "least", "children", "leaves", "saved")
_LISTS = ", ".join(f"{name} array<long>" for name in ("ids", "sizes", *SUMS))
_NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
_FOUND = f"kind string, node long, parent long, {_NODE}, ends string, {_LISTS}"
_COLUMNS = [field.split()[0] for field in _FOUND.split(", ")]


def turn_lists(turns: DataFrame) -> DataFrame:
    """Each conversation's turns as ``conv_id, ids, sizes``: two hashes and the text's bytes per turn.

    ``turns`` has ``conv_id, turn, role, text``. Turns go by ``turn``, null first;
    equal ones by role and hash. Null roles and texts count as empty, repeated rows
    are turns of their own. Texts aren't shuffled.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    hashes = [F.xxhash64(F.lit(seed), role, text).alias(f"h{seed}") for seed in (1, 2)]
    rows = turns.select("conv_id", F.struct("turn", role.alias("role"), *hashes, F.octet_length(text).cast("long").alias("size")).alias("t"))
    found = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    return found.select(
        "conv_id", F.flatten(F.transform("t", lambda t: F.array(t["h1"], t["h2"]))).alias("ids"), F.col("t.size").alias("sizes")
    )


def _shards(batches: Iterator[pd.DataFrame], cells: float, least: int) -> Iterator[pd.DataFrame]:
    """Cut sorted rows into shards whose padded matrix stays within ``cells``, but of ``least`` rows each."""
    held, rows, deepest = [], 0, 0
    for batch in batches:
        start = 0
        for n, depth in enumerate(map(len, batch["sizes"])):
            rows, deepest = rows + 1, max(deepest, depth + 1)
            if rows >= least and rows * deepest >= cells:
                yield pd.concat([*held, batch.iloc[start : n + 1]], ignore_index=True)
                held, rows, deepest, start = [], 0, 0, n + 1
        if start < len(batch):
            held.append(batch.iloc[start:])
    if held:
        yield pd.concat(held, ignore_index=True)


def _padded(lists, lengths: np.ndarray, width: int, by: int) -> np.ndarray:
    out = np.full((len(lengths), width), by, np.int64)
    out[np.arange(width)[None, :] < lengths[:, None]] = np.concatenate([*lists, np.empty(0, np.int64)])
    return out


def _sums(shard: pd.DataFrame, depth: np.ndarray) -> dict[str, np.ndarray]:
    """What each row adds to its nodes, by depth from the root."""
    width = int(depth.max()) + 1
    if "conv_id" not in shard:
        return {name: _padded(shard[name], depth + 1, width, 0) for name in SUMS}
    shape, zero = (len(shard), width), np.int64(0)
    sums = {name: np.broadcast_to(zero, shape) for name in SUMS}
    ids = shard["conv_id"].to_numpy(np.int64)
    return sums | {"members": np.broadcast_to(np.int64(1), shape), "least": np.broadcast_to(ids[:, None], shape)}


def _ends(shard: pd.DataFrame, rows: np.ndarray) -> str:
    return ",".join(map(str, np.sort(shard["conv_id"].to_numpy(np.int64)[rows]).tolist()))


def _nodes(shard: pd.DataFrame, whole: bool) -> Iterator[pd.DataFrame]:
    """Nodes that lie within a shard, the ways to its edges, and conversations that end on those ways."""
    depth = shard["sizes"].map(len).to_numpy()
    deepest = int(depth.max())
    turns = _padded(shard["ids"], 2 * depth, 2 * deepest, _PAD)
    if deepest:
        order = np.lexsort(turns.T[::-1])
        shard, depth, turns = shard.iloc[order].reset_index(drop=True), depth[order], turns[order]
    sizes = np.pad(_padded(shard["sizes"], depth, deepest, 0), ((0, 0), (1, 0)))
    sums = _sums(shard, depth)
    first_level = "conv_id" in shard

    changed = np.ones(turns.shape, bool)
    changed[1:] = turns[1:] != turns[:-1]
    starts = np.zeros(sizes.shape, bool)
    starts[0, 0] = True
    starts[:, 1:] = np.logical_or.accumulate(changed, axis=1)[:, 1::2]
    names = np.zeros(sizes.shape, np.uint64)
    halves = turns.view(np.uint64)
    for d in range(deepest):
        names[:, d + 1] = mix(mix(names[:, d] * np.uint64(3) + halves[:, 2 * d]) * np.uint64(5) + halves[:, 2 * d + 1] + np.uint64(1))
    names = names.view(np.int64)

    found, edges, below = [], {0: [], len(shard) - 1: []}, None
    for d in range(deepest, -1, -1):
        rows = np.flatnonzero(depth >= d)
        cut = np.flatnonzero(starts[rows, d])
        at = rows[cut]
        add = {name: (np.minimum if name == "least" else np.add).reduceat(sums[name][rows, d], cut) for name in SUMS}
        done = np.full(len(at), whole)
        if not whole:
            done[:] = True
            done[0] &= at[0] != 0
            done[-1] &= rows[-1] != len(shard) - 1
        if below is not None:
            parent = np.searchsorted(at, below["at"], "right") - 1
            settled = below["done"]
            for name, value in (("children", np.ones(len(parent), np.int64)), ("leaves", below["n_leaves"]), ("saved", below["saved_tokens"])):
                np.add.at(add[name], parent[settled], value[settled])
            known = np.where(done[parent], add["least"][parent], _NONE)
            found.append((d + 1, below, known, names[at[parent], d]))
        below = {
            "at": at,
            "done": done,
            "node": names[at, d],
            "conv_id": add["least"],
            "n_convs": add["members"],
            "n_children": add["children"],
            "n_leaves": np.where(add["children"] == 0, 1, add["leaves"]),
            "saved_tokens": add["saved"] + (add["members"] - 1) * sizes[at, d],
            "ends": np.full(len(at), _EMPTY, object) if first_level else np.full(len(at), None, object),
        }
        if first_level and (depth == d).any():
            last = np.flatnonzero(depth == d)
            owner = np.searchsorted(at, last, "right") - 1
            groups = np.split(last, np.flatnonzero(np.diff(owner)) + 1)
            for node, group in zip(np.unique(owner), groups, strict=True):
                ids = _ends(shard, group)
                if done[node]:
                    below["ends"][node] = hashlib.sha256(ids.encode()).hexdigest()
                else:
                    yield _table("ends", node=[below["node"][node]], depth=[d], conv_id=[shard["conv_id"][group].min()], ends=[ids])
        if not whole:
            # Nodes on both ways count once, on the way to the first row.
            neutral = {name: _NONE if name == "least" else 0 for name in SUMS}
            for row, node in {0: 0, len(shard) - 1: len(at) - 1}.items():
                if depth[row] >= d:
                    shared = row and node == 0 and at[0] == 0
                    edges[row].append(neutral if shared else {name: add[name][node] for name in SUMS})
    found.append((0, below, np.full(1, _NONE), np.zeros(1, np.int64)))

    for d, nodes, known, parents in found:
        keep = nodes["done"]
        if keep.any():
            own = {name: nodes[name][keep] for name in nodes if name not in ("at", "done")}
            yield _table("node", **own, depth=np.full(keep.sum(), d), parent_conv_id=known[keep], parent=parents[keep])
    for row, way in edges.items():
        if way and any(step["members"] for step in way):
            lists = {name: [np.array([step[name] for step in reversed(way)], np.int64)] for name in SUMS}
            yield _table("way", ids=[turns[row, : 2 * depth[row]]], sizes=[sizes[row, 1 : depth[row] + 1]], **lists)


def _table(kind: str, **columns) -> pd.DataFrame:
    table = pd.DataFrame({name: list(values) if name in ("ids", "sizes", *SUMS) else values for name, values in columns.items()})
    table["kind"] = kind
    for name in _COLUMNS:
        if name not in table:
            table[name] = None if name in ("ends", "ids", "sizes", *SUMS) else 0
    return table[_COLUMNS]


def _level(rows: DataFrame, cells: int, least: int, whole: bool) -> DataFrame:
    """One pass over sorted rows, saved so that a lost executor costs no earlier pass."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shard in _shards(batches, float("inf") if whole else cells, least):
            yield from _nodes(shard, whole)

    spark, path = rows.sparkSession, scratch_path(rows.sparkSession, "trie")
    rows.mapInPandas(find, _FOUND).write.partitionBy("kind").parquet(path)
    return spark.read.schema(_FOUND).parquet(path)


def _digests(pieces: DataFrame) -> DataFrame:
    """Digest of the joined ids per node, from pieces in order; a node's ids pass through one task piece by piece."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, state = None, None
        for batch in batches:
            done = []
            for node, depth, ids in zip(batch["node"], batch["depth"], batch["ends"], strict=True):
                if (node, depth) == key:
                    state.update(b"," + ids.encode())
                    continue
                if key is not None:
                    done.append((*key, state.hexdigest()))
                key, state = (node, depth), hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["node", "depth", "found"])
        if key is not None:
            yield pd.DataFrame([(*key, state.hexdigest())], columns=["node", "depth", "found"])

    ordered = pieces.repartition("node", "depth").sortWithinPartitions("node", "depth", "conv_id")
    return ordered.select("node", "depth", "ends").mapInPandas(digest, "node long, depth long, found string")


def prefix_trie(conversations: DataFrame, cells: int = CELLS, least_rows: int = ROWS) -> DataFrame:
    """All distinct beginnings of conversations, one row per node of their trie.

    ``conversations`` is what ``turn_lists`` returns, with unique ids; a
    conversation may have no turns. A node at ``depth`` d is a sequence of d turns
    that conversations start with, its members; the root is the empty sequence.

    ``conv_id`` is the smallest member, so the node's text is that
    conversation's turn d, and ``parent_conv_id`` the smallest member of the node
    above (null for the root). ``n_convs`` counts members, ``n_children`` nodes one
    turn longer and ``n_leaves`` nodes without children in the subtree.
    ``saved_tokens`` sums (members - 1) x bytes of the last text over the subtree:
    what needn't be processed again if beginnings are shared. ``ends_sha256`` is
    the digest of the ascending ids of members that end here, joined by commas.
    Rows without ``conv_id`` are left out; no conversations give no nodes.
    ``cells`` and ``least_rows`` bound the shards and don't change the result.
    """
    spark = conversations.sparkSession
    known = conversations.where("conv_id is not null").select("conv_id", "ids", "sizes")
    found = _level(known.repartitionByRange("ids", "conv_id").sortWithinPartitions("ids", "conv_id"), cells, least_rows, whole=False)
    nodes, pieces = found.where("kind = 'node'"), found.where("kind = 'ends'")
    upper = spark.createDataFrame([], nodes.schema)
    ways = found.where("kind = 'way'")
    while True:
        rows, deepest = ways.agg(F.count("*"), F.max(F.size("sizes"))).first()
        if not rows:
            break
        size, ways = rows * (deepest + 1), ways.select("ids", "sizes", *SUMS)
        whole = size <= cells or rows <= least_rows
        # Several shards per task, so that the edges of tasks don't keep the table from shrinking.
        parts = ways.repartition(1) if whole else ways.repartitionByRange(max(1, min(size // cells, rows // (4 * least_rows))), "ids")
        found = _level(parts.sortWithinPartitions("ids"), cells, least_rows, whole)
        upper = upper.union(found.where("kind = 'node'"))
        if whole:
            break
        ways = found.where("kind = 'way'")

    columns = ["node", "parent", *[field.split()[0] for field in _NODE.split(", ")], "ends"]
    upper = upper.select(*columns).join(_digests(pieces), ["node", "depth"], "left").withColumn("ends", F.coalesce("found", F.lit(_EMPTY)))
    both = nodes.select(*columns).union(upper.select(*columns))
    above = upper.select(F.col("node").alias("parent"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("above"))
    parent = F.when(F.col("depth") == 0, None).when(F.col("parent_conv_id") == _NONE, F.col("above")).otherwise(F.col("parent_conv_id"))
    return both.join(above, ["parent", "depth"], "left").select(
        "conv_id", "depth", parent.alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens", F.col("ends").alias("ends_sha256")
    )
