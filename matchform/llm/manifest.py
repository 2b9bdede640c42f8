"""A Merkle manifest of a dataset: one root digest that every document can be checked against.

Each document is a leaf.  Within a group (a language) leaves stand in order of ``doc_id``; every
``WIDTH`` neighbours are hashed into one node until one is left, and the groups' last nodes are hashed
into the root in the same way.  A document's proof is the list of the nodes beside its path to the root.

No leaves are sorted.  The ids of a group are a bitmap, kept as 64-bit words of which only those with
ids exist; partial words made in each task merge by a bitwise or.  A directory holds the number of ids below each word,
summed by blocks and blocks of blocks, so no window sees more than 2^16 rows.  A leaf's place is what the directory
says for its word plus the bits below its own.  From then on a node is a slot of the array that its
place names, and each level has an eighth of the rows of the one below.

Null ids come first.  Where a group repeats a ``doc_id``, the second rows of all ids (by leaf) stand in id
order behind the first ones, and so on.  Null columns have a mark of their own, so they differ from empty ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchform.plans.workspace import checkpoint_root

#: Nodes that are hashed into one (2^3).
WIDTH_BITS = 3
#: The word before that of the smallest id, for null ids.
NO_ID = -(1 << 57) - 1
#: How many bits of a word's number each step up in the directory drops.
BLOCKS = (10, 16, 16, 16)


def digest(*parts: str | Column) -> Column:
    """SHA-256, as lowercase hex, of strings or bytes in a row."""
    return F.sha2(F.concat(*parts), 256)


def leaf(*columns: str | Column) -> Column:
    """The digest of a row: each value with its length in front, so that no two rows read the same; ``-`` for null."""

    def part(value: str | Column) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(*map(part, columns))


def _directory(words: DataFrame, group: list[str]) -> DataFrame:
    """``words`` with ``below``, the number of ids of their group in words before them."""
    level = words.select(*group, F.col("word").alias("at"), "ids")
    levels = []
    for bits in (*BLOCKS, None):
        block = F.lit(0).cast("long") if bits is None else F.shiftright("at", bits)
        level = level.withColumn("block", block)
        before = Window.partitionBy(*group, "block").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
        levels.append(level.select(*group, "at", "block", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("below")))
        level = level.groupBy(*group, F.col("block").alias("at")).agg(F.sum("ids").alias("ids"))
    total = levels.pop()
    for lower in reversed(levels):
        above = total.select(*group, F.col("at").alias("block"), F.col("below").alias("more"))
        total = lower.join(above, [*group, "block"]).select(*group, "at", (F.col("below") + F.col("more")).alias("below"))
    return words.join(total.withColumnRenamed("at", "word"), [*group, "word"])


def ranked(leaves: DataFrame) -> DataFrame:
    """``leaves`` (``group``, ``doc_id``, ``leaf``, ``row``) with ``place``, their number in the group from 0, and ``size``, that of its leaves."""
    word = F.coalesce(F.shiftright("doc_id", 6), F.lit(NO_ID))
    rows = leaves.withColumn("word", word).repartition("group", "word")
    twins = Window.partitionBy("group", "word", "doc_id").orderBy("leaf")
    rows = rows.withColumn("copy", F.row_number().over(twins))
    bit = F.coalesce(F.col("doc_id").bitwiseAND(63), F.lit(0)).cast("int")
    mask = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("mask")
    words = rows.groupBy("group", "copy", "word").agg(mask, F.count(F.lit(1)).alias("ids"))
    copies = words.groupBy("group", "copy").agg(F.sum("ids").alias("size"))
    earlier = Window.partitionBy("group").orderBy("copy").rowsBetween(Window.unboundedPreceding, -1)
    size = F.sum("size").over(Window.partitionBy("group")).alias("size")
    copies = copies.select("group", "copy", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"), size)
    directory = _directory(words, ["group", "copy"]).join(copies, ["group", "copy"])
    lower = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), bit))
    place = F.col("before") + F.col("below") + F.bit_count(F.col("mask").bitwiseAND(lower))
    found = rows.join(directory, ["group", "copy", "word"])
    return found.select(*leaves.columns, place.cast("long").alias("place"), "size")


def _runs(nodes: DataFrame) -> DataFrame:
    """Arrays of neighbouring nodes, in order: ``group``, ``size``, ``run`` and ``slots``."""
    run = F.shiftright("place", WIDTH_BITS).alias("run")
    slot = F.struct(F.col("place").bitwiseAND((1 << WIDTH_BITS) - 1).alias("slot"), "hash")
    return nodes.groupBy("group", "size", run).agg(F.sort_array(F.collect_list(slot))["hash"].alias("slots"))


def levels(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The runs of every level, lowest first, and each group's last node (``group``, ``hash``, ``height``).

    ``nodes`` has ``group``, its ``size`` in nodes, ``place`` and ``hash``.  ``height`` counts the levels of a group.
    """
    runs, tops = [], None
    while True:
        single = nodes.where("size = 1").select("group", "hash", F.lit(len(runs)).alias("height"))
        tops = single if tops is None else tops.unionByName(single)
        level = _runs(nodes.where("size > 1")).checkpoint()
        if level.isEmpty():
            return runs, tops.checkpoint()
        runs.append(level.drop("size"))
        size = F.shiftright(F.col("size") + (1 << WIDTH_BITS) - 1, WIDTH_BITS).alias("size")
        nodes = level.select("group", size, F.col("run").alias("place"), digest(F.array_join("slots", "")).alias("hash"))


def beside(slots: Column, slot: Column) -> Column:
    """The hashes in a run before and after one slot, each joined."""
    before = F.array_join(F.slice(slots, 1, slot), "")
    after = F.array_join(F.slice(slots, slot + 2, 1 << WIDTH_BITS), "")
    return F.struct(before.alias("before"), after.alias("after"))


def _down(parents: DataFrame, runs: DataFrame) -> DataFrame:
    """The runs of a level with what their parents have: ``subroot`` and the ``path`` above the run."""
    return runs.join(parents.withColumnRenamed("place", "run"), ["group", "run"])


def _children(runs: DataFrame) -> DataFrame:
    """The nodes in runs, each with its own path."""
    nodes = runs.select("group", "run", "slots", "subroot", "path", F.posexplode("slots").alias("slot", "hash"))
    place = F.shiftleft("run", WIDTH_BITS) + F.col("slot")
    path = F.concat(F.array(beside(F.col("slots"), F.col("slot"))), "path")
    return nodes.select("group", place.alias("place"), "subroot", path.alias("path"))


def folded(leaf_hash: Column, path: Column) -> Column:
    """The root that a leaf and the nodes beside its path give."""
    return F.aggregate(path, leaf_hash, lambda at, side: digest(side["before"], at, side["after"]))


def prove(leaves: DataFrame) -> DataFrame:
    """``leaves`` (``doc_id``, ``group``, ``leaf`` and more), each with its proof.

    Adds ``subroot`` (the last node of its group), ``root`` (of all groups, in order of their names, null
    first) and ``path``, the hashes before and after the node at each level, lowest first.  Proofs are
    worked out from the root down and reach the leaves once for a whole run of them.
    """
    checkpoint_root(leaves.sparkSession)
    # nulls are a group too: names get a letter in front, so that one is left for them
    group = F.coalesce(F.concat(F.lit("="), "group"), F.lit(""))
    named = leaves.select(group.alias("group"), "doc_id", "leaf", F.struct(*leaves.columns).alias("row"))
    placed = ranked(named.checkpoint()).select("group", "size", "place", "leaf", "row").checkpoint()
    runs, tops = levels(placed.select("group", "size", "place", F.col("leaf").alias("hash")))
    number = F.row_number().over(Window.orderBy("group")) - 1  # of groups, not of documents
    top = tops.select("group", "height", "hash", number.cast("long").alias("place")).checkpoint()
    upper, last = levels(top.select(F.lit("").alias("group"), top.agg(F.count(F.lit(1))).scalar().alias("size"), "place", "hash"))
    nothing = F.array().cast("array<struct<before:string,after:string>>").alias("path")
    paths = last.select("group", F.lit(0).cast("long").alias("place"), "hash", nothing).withColumnRenamed("hash", "subroot")
    for level in reversed(upper):
        paths = _children(_down(paths, level))
    heads = top.join(paths.select("place", "path"), "place")
    heads = heads.select("group", "height", F.lit(0).cast("long").alias("place"), F.col("hash").alias("subroot"), "path").checkpoint()
    parents = heads.where("height > 0 and false").drop("height")
    for height in range(len(runs), 0, -1):
        parents = parents.unionByName(heads.where(F.col("height") == height).drop("height"))
        own = _down(parents, runs[height - 1])
        parents = _children(own) if height > 1 else own
    lone = heads.where("height = 0").select("group", F.col("place").alias("run"), "subroot", "path")
    lowest = parents.withColumnRenamed("place", "run").unionByName(lone, allowMissingColumns=True)
    found = placed.withColumn("run", F.shiftright("place", WIDTH_BITS)).join(lowest, ["group", "run"])
    slot = F.col("place").bitwiseAND((1 << WIDTH_BITS) - 1).cast("int")
    path = F.col("path") if not runs else F.when(F.col("slots").isNull(), F.col("path")).otherwise(F.concat(F.array(beside(F.col("slots"), slot)), "path"))
    root = last.select("hash").scalar()
    return found.select("row.*", "subroot", root.alias("root"), path.alias("path"))


def audit(docs: DataFrame, received: str, columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")) -> DataFrame:
    """Check copies of documents against the manifest of the originals.

    ``received`` names a column with the text as it arrived, ``columns`` those that a leaf is made of.  Returns
    ``doc_id``, the original's ``leaf``, ``subroot``, ``root`` and ``path``, ``folded_root`` (what the copy
    leads to) and ``verified`` (whether that is the root).
    """
    copy = leaf(*[F.col(received) if c == "text" else F.col(c) for c in columns])
    proofs = prove(docs.select("doc_id", F.col("lang").alias("group"), leaf(*columns).alias("leaf"), copy.alias("copy")))
    found = proofs.withColumn("folded_root", folded(F.col("copy"), F.col("path")))
    return found.select("doc_id", "leaf", "subroot", "root", "path", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
