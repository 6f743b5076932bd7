"""Cutting a corpus into shards of nearly equal size along a k-d tree."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.session import checkpoint_root
from shopflow.sources.tables import read_table

SHARDS = 40
#: Bytes that a document takes besides its text.
OVERHEAD = 16
BINS = 1024
#: A cut goes through rows that weigh more than this share of a shard together, if their texts differ.
TOLERANCE = 0.03
#: Rows numbered by one task.
SLOT_ROWS = 100_000


@dataclass
class Node:
    """A leaf with shard ``first``, or a split of ``shards`` shards along one dimension.

    Rows go left whose place comes before ``limit``: first their bin between
    ``low`` and ``high`` counts, then their checksum, ten or twelve bits at a
    time, then the bin of their id.
    """

    first: int
    shards: int
    dimension: int = 0
    low: float = 0.0
    high: float = 0.0
    limit: tuple[int, ...] = ()
    left: Node | None = None
    right: Node | None = None

    def bins(self) -> list[Column]:
        """The bins that decide, in the order in which they count."""
        width = max(self.high - self.low, 1e-12)
        place = F.floor((F.col(f"d{self.dimension}") - self.low) / width * BINS)
        checksum = [F.shiftright("checksum", 22), F.shiftright("checksum", 12) % 1024, F.col("checksum") % 4096]
        return [F.least(F.greatest(place, F.lit(0)), F.lit(BINS - 1)), *checksum, F.pmod(F.xxhash64("doc_id"), F.lit(BINS))]

    def choose(self, at_leaf) -> Column:
        """An expression that leads every row to ``at_leaf(leaf)`` of its leaf."""
        if self.left is None:
            return at_leaf(self)
        before = F.lit(False)
        for place, limit in reversed(list(zip(self.bins(), self.limit))):
            before = (place < limit) | ((place == limit) & before)
        return F.when(before, self.left.choose(at_leaf)).otherwise(self.right.choose(at_leaf))

    def leaves(self) -> list[Node]:
        return [self] if self.left is None else self.left.leaves() + self.right.leaves()


def grow_tree(rows: DataFrame, dimensions: int, shards: int) -> Node:
    """Split the rows (``doc_id``, ``checksum``, ``size``, ``d0`` and so on) until every leaf is one shard.

    All leaves of a level are split together. A leaf is cut along the dimension
    that is widest in it, relative to the whole corpus, where the sizes on
    both sides are as the numbers of shards. The weighted median comes from
    histograms of fixed width summed over the cluster: of the dimension, then
    of the checksums in the bin that holds the median, as finely as its weight
    asks for. Only a text whose copies outweigh a shard is cut by ids.
    """
    root = Node(0, shards)
    spread = None
    while open_leaves := {x.first: x for x in root.leaves() if x.shards > 1}:
        leaf = root.choose(lambda x: F.lit(x.first))
        ranges = [f(f"d{i}") for i in range(dimensions) for f in (F.min, F.max)]
        stats = {x[0]: x for x in rows.groupBy(leaf.alias("leaf")).agg(F.sum("size"), *ranges).collect()}
        if spread is None:
            spread = [max(stats[0][3 + 2 * i] - stats[0][2 + 2 * i], 1e-12) for i in range(dimensions)] if stats else []
        left_over = {}
        for first, node in open_leaves.items():
            if first in stats:
                _, size, *ends = stats[first]
                widths = [(ends[2 * i + 1] - ends[2 * i]) / spread[i] for i in range(dimensions)]
                node.dimension = widths.index(max(widths))
                node.low, node.high = ends[2 * node.dimension : 2 * node.dimension + 2]
                left_over[first] = size * (node.shards // 2) / node.shards
        share = {first: stats[first][1] / open_leaves[first].shards for first in left_over}
        for level in range(5):
            if not left_over:
                break
            _narrow(rows, root, open_leaves, left_over, share, level)
        for node in open_leaves.values():
            half = node.shards // 2
            node.left, node.right = Node(node.first, half), Node(node.first + half, node.shards - half)
    return root


def _narrow(rows, root, open_leaves, left_over, share, level) -> None:
    """Find each leaf's median bin at one level; leaves whose bin is light enough are done and leave ``left_over``."""
    def decided(node: Node) -> Column:
        if node.first not in left_over:
            return F.lit(None)
        bins = node.bins()
        inside = F.lit(True)
        for place, limit in zip(bins, node.limit):
            inside &= place == limit
        return F.when(inside, F.struct(F.lit(node.first).alias("leaf"), bins[level].cast("long").alias("bin")))

    found = rows.groupBy(root.choose(decided).alias("at")).agg(F.sum("size").alias("size")).where("at is not null")
    histograms: dict[int, list[tuple[int, int]]] = {}
    for row in found.collect():
        histograms.setdefault(row["at"]["leaf"], []).append((row["at"]["bin"], row["size"]))
    for first, bins in histograms.items():
        node, missing = open_leaves[first], left_over[first]
        for place, size in sorted(bins):
            if size >= missing:
                break
            missing -= size
        # After level 3 the bin holds copies of one text.
        if level == 4 or level and size <= (TOLERANCE if level < 3 else 1) * share[first]:
            node.limit = (*node.limit, place + (missing > size / 2))
            del left_over[first]
        else:
            node.limit = (*node.limit, place)
            left_over[first] = missing


def assign_shards(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal bytes.

    ``documents`` has ``doc_id`` and ``text``; further columns are ignored.
    Returns one row per input row: ``doc_id``, ``size`` (bytes of the UTF-8
    text, 0 for null, and a fixed overhead), ``text_crc32``, ``shard`` and
    ``slot``, the row's place in its shard, without gaps. A shard holds
    documents that are alike in characters per byte (which tells scripts
    apart), word length and line length. Equal texts stay together unless they
    outweigh a shard. With fewer rows than shards some stay empty.
    """
    checkpoint_root(documents.sparkSession)
    text = F.coalesce("text", F.lit(""))
    characters = F.greatest(F.length(text), F.lit(1))
    number = lambda mark: F.length(text) - F.length(F.replace(text, F.lit(mark), F.lit("")))
    rows = documents.select(
        "doc_id", F.crc32(text.cast("binary")).alias("checksum"), (F.octet_length(text) + OVERHEAD).cast("long").alias("size"),
        (characters / F.greatest(F.octet_length(text), F.lit(1))).alias("d0"),
        (number(" ") / characters).alias("d1"), (number("\n") / characters).alias("d2"),
    ).checkpoint()
    tree = grow_tree(rows, 3, shards)
    placed = rows.select("doc_id", "size", "checksum", tree.choose(lambda x: F.lit(x.first)).alias("shard"))
    parts = max(1, -(-rows.count() // (shards * SLOT_ROWS)) * 2)
    placed = placed.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "part").agg(F.count("*").alias("n")).select(
        "shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")
    )
    order = Window.partitionBy("shard", "part").orderBy("doc_id", "checksum")
    return placed.withColumn("place", F.row_number().over(order)).join(offsets, ["shard", "part"]).select(
        "doc_id", "size", F.col("checksum").alias("text_crc32"), "shard", (F.col("offset") + F.col("place") - 1).alias("slot")
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in shards of nearly equal bytes."""
    return assign_shards(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
