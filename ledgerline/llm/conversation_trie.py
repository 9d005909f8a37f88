"""A prefix trie over conversations, built as a burst trie whose containers are spread over the cluster.

Conversations that begin with the same turns share the nodes of these turns, so the trie tells how much text a
cache of shared prefixes saves.  All conversations start in one container under the root.  A container that holds too
much is burst: the turns that all of its conversations share become nodes, and each next turn gets a container of its
own, which may burst in turn.  Small containers are then sorted and swept into nodes, each within one task.  Equal
conversations are one entry with a count, so any number of copies makes no container larger.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import stored

CONTAINER_TURNS = 4_096  # a container with more turns below its head is burst
CHUNK_BYTES = 1 << 20  # of joined ids, for the checksum of a node where very many conversations end
WORD = r"[^\\x20\\x09-\\x0D]+"

NODE = ("depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, path binary")


def conversation_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conversation with its turns in order: ``steps`` (a 16-byte key and the words of each turn) and
    ``path`` (a key of the whole)."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    key = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    ordered = (turns.where("conv_id IS NOT NULL")
               .select(F.col("conv_id").cast("long").alias("conv_id"),
                       F.struct(F.col("turn").alias("turn"), role.alias("role"), key.alias("key"),
                                F.expr(f"regexp_count(coalesce(text, ''), '{WORD}')").alias("words")).alias("step"))
               .groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps")))
    steps = F.transform("steps", lambda step: F.struct(step["key"].alias("key"), step["words"].alias("words")))
    found = (conversations.select(F.col("conv_id").cast("long").alias("conv_id")).dropna().distinct()
             .join(ordered, "conv_id", "left")
             .select("conv_id", F.coalesce(steps, F.expr("CAST(array() AS array<struct<key: binary, words: int>>)"))
                     .alias("steps")))
    whole = F.aggregate("steps", F.lit("").cast("string"), lambda text, step: F.md5(F.concat(text.cast("binary"), step["key"])))
    return found.withColumn("path", F.unhex(F.md5(whole.cast("binary"))))


def _common(a: Column, b: Column) -> Column:
    """Number of leading steps that two conversations share."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x["key"] == y["key"], F.lit(False)))
    first = F.array_position(same, F.lit(False))
    return F.when(first == 0, F.size(a)).otherwise(first - 1).cast("int")


def _burst(entries: DataFrame, limit: int) -> tuple[DataFrame, list[DataFrame]]:
    """Burst containers until none is too large: the entries of all containers left, and the heads burst in each round.

    An entry is a different conversation with its number of copies ``n`` and the smallest of their ids ``least``.
    A container is known by its ``head``; ``above`` lists the heads that it stands under.
    """
    root = F.lit(b"").cast("binary")
    whole = entries.select(root.alias("head"), F.lit(0).alias("depth"), F.lit(None).cast("long").alias("parent"),
                           F.expr("CAST(array() AS array<binary>)").alias("above"), "steps", "path", "n", "least")
    ready, heads = [], []
    while True:
        sizes = whole.groupBy("head").agg(
            F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.first("above").alias("above"),
            F.sum(F.size("steps") - F.col("depth") + 1).alias("turns"), F.count("*").alias("entries"),
            F.sum("n").alias("n_convs"), F.min("least").alias("conv_id"), F.min(F.struct("steps", "path")).alias("low"),
            F.max("steps").alias("high"))
        large = stored(sizes.where(F.col("turns") > limit).where("entries > 1").withColumn(
            "shared", _common(F.col("low.steps"), F.col("high"))).drop("high"), "burst-heads")
        if large.isEmpty():
            return reduce(DataFrame.unionByName, [*ready, whole]), heads
        marked = whole.join(large.select("head", "shared", "conv_id"), "head", "left")
        ready.append(marked.where("shared IS NULL").drop("shared", "conv_id"))
        heads.append(large)
        whole = stored(marked.where("size(steps) > shared").select(
            F.unhex(F.md5(F.concat("head", F.expr("steps[shared].key")))).alias("head"),
            (F.col("shared") + 1).alias("depth"), F.col("conv_id").alias("parent"),
            F.concat("above", F.array("head")).alias("above"), "steps", "path", "n", "least"), "burst-members")


class _Sweep:
    """Turns the sorted entries of one container into nodes.

    ``open`` holds the nodes on the way to the entry at hand.  A node is given out when the one above it closes, as only
    then the smallest id above is known.
    """

    def __init__(self, depth: int, parent: int | None, above: list[bytes]):
        self.top, self.parent, self.above = depth, parent, above
        self.steps: list[dict] = []
        self.open: list[list] = []  # conv_id, n_convs, n_children, n_leaves, saved_tokens, words, path, closed children
        self.nodes: list[tuple] = []

    def add(self, steps: list[dict], path: bytes, n: int, least: int) -> None:
        shared = 0
        if self.open:
            shared = next((i for i, (a, b) in enumerate(zip(self.steps, steps)) if a["key"] != b["key"]),
                          min(len(self.steps), len(steps)))
            self.close(shared - self.top + 1)
        for depth in range(self.top + len(self.open), len(steps) + 1):
            self.open.append([None, 0, 0, 0, 0, steps[depth - 1]["words"] if depth else 0, None, []])
        last = self.open[-1]
        last[0], last[1], last[6] = least, n, path
        self.steps = steps

    def close(self, keep: int) -> None:
        while len(self.open) > keep:
            depth = self.top + len(self.open) - 1
            conv, n, children, leaves, saved, words, path, closed = self.open.pop()
            leaves, saved = leaves or 1, saved + (n - 1) * words
            self.nodes += [(child[0], child[1], conv, *child[2:]) for child in closed]
            node = (depth, conv, n, children, leaves, saved, path)
            if not self.open:
                self.nodes.append((depth, conv, self.parent, *node[2:]))
                continue
            up = self.open[-1]
            up[0] = conv if up[0] is None else min(up[0], conv)
            up[1], up[2], up[3], up[4] = up[1] + n, up[2] + 1, up[3] + leaves, up[4] + saved
            up[7].append(node)

    def finish(self) -> pa.RecordBatch:
        self.close(0)
        *columns, = zip(*self.nodes)
        kinds = [pa.int64()] * 7 + [pa.binary()]
        above = [None] * (len(self.nodes) - 1) + [self.above]  # the container's top node comes last
        return pa.record_batch([*(pa.array(column, kind) for column, kind in zip(columns, kinds)),
                                pa.array(above, pa.list_(pa.binary()))],
                               names=[*(part.split()[0] for part in NODE.split(", ")), "above"])


def _sweep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of all containers; their entries come in one run each, sorted by their turns."""
    head = sweep = None
    for batch in batches:
        for at in range(0, batch.num_rows, 1024):
            for row in batch.slice(at, 1024).to_pylist():
                if row["head"] != head or sweep is None:
                    if sweep is not None:
                        yield sweep.finish()
                    head, sweep = row["head"], _Sweep(row["depth"], row["parent"], row["above"])
                sweep.add(row["steps"], row["path"], row["n"], row["least"])
    if sweep is not None:
        yield sweep.finish()


def _join_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of ids of one path, sorted, as comma-joined texts of bounded size."""
    path, ids, size = None, [], 0

    def run() -> pa.RecordBatch:
        return pa.record_batch([pa.array([path], pa.binary()), pa.array([ids[0]], pa.int64()),
                                pa.array([",".join(map(str, ids))])], names=["path", "first", "ids"])

    for batch in batches:
        for key, conv in zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist()):
            if ids and (key != path or size > CHUNK_BYTES):
                yield run()
                ids, size = [], 0
            path = key
            ids.append(conv)
            size += 20
    if ids:
        yield run()


def _digest_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the joined texts of each path, which come in order."""
    path = digest = None

    def done() -> pa.RecordBatch:
        return pa.record_batch([pa.array([path], pa.binary()), pa.array([digest.hexdigest()])], names=["path", "ends_sha256"])

    for batch in batches:
        for key, ids in zip(batch.column("path").to_pylist(), batch.column("ids").to_pylist()):
            if key == path:
                digest.update(b",")
            else:
                if digest is not None:
                    yield done()
                path, digest = key, hashlib.sha256()
            digest.update(ids.encode())
    if digest is not None:
        yield done()


def _end_digests(paths: DataFrame, entries: DataFrame) -> DataFrame:
    """For each path the SHA-256 of its conversations' ids.  A path that very many share is joined by many tasks."""
    single = entries.where("n = 1").select("path", F.sha2(F.col("least").cast("string").cast("binary"), 256).alias("ends_sha256"))
    copies = paths.select("path", "conv_id").join(entries.where("n > 1").select("path"), "path", "left_semi")
    chunks = (copies.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
              .mapInArrow(_join_ids, "path binary, first long, ids string"))
    several = (chunks.repartition("path").sortWithinPartitions("path", "first").select("path", "ids")
               .mapInArrow(_digest_ids, "path binary, ends_sha256 string"))
    return single.union(several)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, limit: int = CONTAINER_TURNS) -> DataFrame:
    """The nodes of the trie over ``turns`` (conv_id, turn, role, text), the textless root included.

    ``conversations`` (conv_id) may name conversations without any turn, which end at the root.  For each node: conv_id,
    the smallest id of its conversations; its depth; parent_conv_id, the same of the node above (null for the root);
    n_convs; n_children; n_leaves, the nodes without children below it or itself; saved_tokens, the words that need not
    be read again if every node's last turn is read once, summed over the node and all below; and ends_sha256, the
    SHA-256 of the ids, comma-joined in ascending order, of the conversations that end here.

    Turns are ordered by ``turn``, nulls first; those that tie, by role and text.  Null roles and texts are empty ones;
    repeated rows are repeated turns.  Rows without conv_id are left out.  No rows give no nodes; other columns are ignored.
    One conversation's turn keys, 16 bytes each, stand in one row.
    """
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    paths = stored(conversation_paths(turns, ids), "conversation-paths")
    entries = stored(paths.groupBy("path").agg(F.count("*").alias("n"), F.min("conv_id").alias("least"),
                                               F.first("steps").alias("steps")), "different-conversations")
    containers, heads = _burst(entries, limit)
    swept = stored(containers.repartition("head").sortWithinPartitions("head", "steps")
                   .mapInArrow(_sweep, f"{NODE}, above array<binary>"), "swept-nodes")
    nodes = swept.drop("above")
    if heads:
        nodes = nodes.unionByName(_head_nodes(stored(reduce(DataFrame.unionByName, heads), "heads"), swept))
    digests = _end_digests(paths, entries)
    return (nodes.join(digests, "path", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))


def _head_nodes(heads: DataFrame, swept: DataFrame) -> DataFrame:
    """Nodes of the turns that burst containers share, from what stands below them.

    All nodes of one head have the same conversations, so they differ in depth and words only.
    """
    words = F.transform(F.slice("low.steps", F.greatest("depth", F.lit(1)), F.col("shared") - F.greatest("depth", F.lit(1)) + 1),
                        lambda step: (F.col("n_convs") - 1) * step["words"].cast("long"))
    saved = F.when(F.col("depth") == 0, F.concat(F.array(F.lit(0).cast("long")), words)).otherwise(words)
    heads = heads.withColumn("saved", saved).withColumn("own", F.aggregate("saved", F.lit(0).cast("long"), lambda a, b: a + b))
    below = (swept.where("above IS NOT NULL").select("above", "n_leaves", "saved_tokens")
             .union(heads.select("above", F.lit(0).cast("long"), "own")))
    sums = (below.select(F.posexplode("above").alias("at", "head"), (F.size("above") - 1).alias("last"), "n_leaves", "saved_tokens")
            .groupBy("head").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("under"),
                                 F.sum((F.col("at") == F.col("last")).cast("long")).alias("n_children")))
    each = heads.join(sums, "head").select("*", F.posexplode("saved").alias("at", "first"))
    last = F.col("at") == F.size("saved") - 1
    rest = F.aggregate(F.expr("slice(saved, at + 1, size(saved))"), F.col("under"), lambda a, b: a + b)
    ends = last & (F.size("low.steps") == F.col("shared"))
    return each.select((F.col("depth") + F.col("at")).cast("long").alias("depth"), "conv_id",
                       F.when(F.col("at") == 0, F.col("parent")).otherwise(F.col("conv_id")).alias("parent_conv_id"), "n_convs",
                       F.when(last, F.col("n_children")).otherwise(1).cast("long").alias("n_children"), "n_leaves",
                       rest.alias("saved_tokens"), F.when(ends, F.col("low.path")).alias("path"))
