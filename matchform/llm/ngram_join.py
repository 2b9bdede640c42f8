"""Similarity join on word shingles: which documents are near copies of each other.

Two documents link when their sets of distinct five-word shingles overlap by at least
``PERCENT`` of their union (Jaccard similarity).  The join is exact:

1.  Equal sets are one node from the start, however many copies there are.
2.  Linked sets share ``common(size)`` of their first ``posted(size)`` shingles, in hash order.  Only these
    are posted, a quarter of all; a set that shares fewer of them with any others is out.
3.  The shared ones are put in another order, rarest first, so that passages which many texts
    quote come last.  A heavy-light join then finds candidates.  For light (small) sets, all
    fixed-size subsets, here pairs, of their first shingles are keys, which rarely agree by chance; heavy
    (large) sets, with far more pairs, post single shingles to inverted lists.  The boundary is
    where the pairs cost more than scanning the lists.
4.  A key links each of its sets to one of them, not to all: that gives clusters outside which no
    two sets can link.  Passages that many texts quote can chain unrelated ones together.  Clusters too
    large for one task therefore go through step 3 again with all their shingles, of which linked
    sets share four in five: a common passage no longer suffices.
5.  Within a cluster the full sets are compared, in blocks of bounded size, by
    going through the lists of their shingles.  Each block hands on who links with whom as a tree.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchform.llm.components import components
from matchform.llm.text import Words, blocks, keyed_texts, mixed
from matchform.operators.lookups import small_side
from matchform.plans.workspace import run_folder

SHINGLE = 5
PERCENT = 80
#: How many list entries may be scanned at the cost of one subset key.
SUBSET_COST = 2
#: Sets and shingles that one task compares at a time, and lists that it lays out at once.
BLOCK_SETS = 3_000
BLOCK_SHINGLES = 1_000_000
LIST_CHUNK = 2_048
#: Shingles with more than this share of all postings, and so many sets in the sample, are hot; one set in so many is looked at.
HOT_SHARE = 1e-4
HOT_LEAST = 50
HOT_SAMPLE = 32

#: The tasks in which a set meets the others of its cluster.
PLACES = "array<struct<root: long, task: long, i: long, j: long>>"


def least_overlap(size: int) -> int:
    """Shingles that a set of ``size`` shares at least with any set that it links with."""
    return -(-PERCENT * size // 100)


def common(size: int) -> int:
    """Shingles that two linked sets share at least among those they post, for the smaller one's ``size``."""
    return 2 + size // 20


def posted(size: int) -> int:
    """First shingles, in any common order, that a set posts.

    Linked sets share ``least_overlap(size)`` shingles.  If fewer than ``common(size)`` of these stood among the
    first ones of a set, too few places would be left behind them for the others.
    """
    return size - least_overlap(size) + common(size)


def sure(size: int) -> int:
    """Posted shingles that a set shares with any linked one, which may be as small as the overlap."""
    return common(least_overlap(size))


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words is one shingle, without words none."""
    words = Words(texts, lower=True)
    first, hashes = words.windows(SHINGLE)
    cuts = np.searchsorted(first, words.first)
    sets = []
    for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        own = hashes[a:b]
        if a == b and words.first[i] < words.first[i + 1]:
            few = words.hash[words.first[i] : words.first[i + 1]]
            own = np.array([xxhash.xxh3_64_intdigest(few.tobytes())], np.uint64)
        sets.append(np.unique(own.view(np.int64)))
    return sets


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, set size, two hashes of the whole set (the first is its node) and its first shingles.

    A task gives the shingles of equal sets only once, so copies don't pile up later.
    """

    def sign(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for frame in blocks(frames):
            rows = []
            for shingles in shingle_sets(list(frame["text"])):
                whole = xxhash.xxh3_128_digest(shingles.tobytes())
                node, check = np.frombuffer(whole, np.int64).tolist()
                new = len(shingles) > 1 and node not in seen
                if len(seen) > 500_000:
                    seen.clear()
                seen.add(node)
                rows.append((len(shingles), node, check, shingles[: posted(len(shingles))] if new else shingles[:0]))
            out = pd.DataFrame(rows, columns=["n_shingles", "node", "check", "first"])
            out.insert(0, "doc_id", frame["doc_id"].astype("Int64").array)
            yield out

    return keyed_texts(docs).mapInPandas(sign, "doc_id long, n_shingles long, node long, check long, first array<long>")


def full_sets(docs: DataFrame) -> DataFrame:
    """``node``, ``shingles`` and ``places`` (a column of ``docs``) of each document, if its set is its ``node``."""

    def read(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in blocks(frames):
            sets = shingle_sets(list(frame["text"]))
            nodes = np.array([np.frombuffer(xxhash.xxh3_128_digest(s.tobytes()), np.int64)[0] for s in sets])
            frame = frame.assign(shingles=pd.Series(sets, index=frame.index, dtype=object))
            yield frame.loc[frame["node"] == nodes, ["node", "shingles", "places"]]

    return keyed_texts(docs, "node", "places").mapInPandas(read, f"node long, shingles array<long>, places {PLACES}")


def stored(frame: DataFrame, path: str) -> DataFrame:
    """``frame``, written to ``path`` and read from there."""
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def hot_shingles(postings: DataFrame) -> DataFrame:
    """``shingle`` and ``about``, its number of sets, for those that would fill a task: over ``HOT_SHARE`` of all ``postings``.

    Found in the postings of one set in ``HOT_SAMPLE``.  At most ``1 / HOT_SHARE`` shingles can be hot.
    """
    some = postings.where(F.pmod(F.xxhash64("node"), F.lit(HOT_SAMPLE)) == 0)
    least = max(some.count() * HOT_SHARE, HOT_LEAST)
    hot = some.groupBy("shingle").agg((F.count("*") * HOT_SAMPLE).alias("about")).where(F.col("about") > least * HOT_SAMPLE)
    return postings.sparkSession.createDataFrame(hot.collect(), "shingle long, about long")


def shared_postings(postings: DataFrame) -> DataFrame:
    """``node``, ``size``, ``least`` and ``shared``: the shingles that other ``postings`` have too, rarest first.

    Sets with fewer than ``least`` of them, which any linked set shares, are left out.  The sets of a shingle are counted where its postings are
    together.  Those of a hot one are spread over the tasks instead: many sets have it for certain, and any number will do
    to order it, as long as all of them see the same.
    """
    marked = postings.join(F.broadcast(hot_shingles(postings)), "shingle", "left")
    together = Window.partitionBy("shingle", F.when(F.col("about").isNotNull(), F.col("node")))
    postings = marked.withColumn("sets", F.coalesce("about", F.count("*").over(together))).where("sets > 1")
    shared = F.array_sort(F.collect_set(F.struct("sets", "shingle")))["shingle"]
    return postings.groupBy("node", "size", "least").agg(shared.alias("shared")).where(F.size("shared") >= F.col("least"))


def boundary(mean_list: float) -> int:
    """Largest size of a light set: its pairs of first shingles cost no more than scanning its lists."""
    size = SHINGLE
    while (posted(size + 1) - sure(size + 1) + 2) * SUBSET_COST <= 2 * mean_list:
        size += 1
    return size


def candidate_keys(sets: DataFrame, light: int) -> DataFrame:
    """``key, node, pair, heavy``: what a set must share with another one to be compared.

    ``sets`` is as from ``shared_postings``.  Linked sets have ``least`` of their ``shared`` shingles in
    common, so one of these stands among the first if at most ``least - 1`` follow, and two if one fewer.
    """

    def post(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            keys, nodes, pairs, heavy = [np.zeros(0, np.int64)], [], [], []
            for node, size, least, shared in zip(frame["node"], frame["size"], frame["least"], frame["shared"], strict=True):
                singles = len(shared) - least + 1
                made = []
                if size <= light:
                    first = np.asarray(shared[: singles + 1], np.int64).view(np.uint64)
                    two = np.array(list(combinations(first, 2)), np.uint64).reshape(-1, 2)
                    low, high = two.min(axis=1), two.max(axis=1)
                    made.append((mixed(low * np.uint64(3) + mixed(high)).view(np.int64), True))
                if size > light or size >= least_overlap(light + 1):
                    made.append((np.asarray(shared[:singles], np.int64), False))
                for found, pair in made:
                    keys.append(found)
                    nodes += [node] * len(found)
                    pairs += [pair] * len(found)
                    heavy += [size > light] * len(found)
            yield pd.DataFrame({"key": np.concatenate(keys), "node": pd.Series(nodes, dtype="int64"), "pair": pd.Series(pairs, dtype=bool), "heavy": pd.Series(heavy, dtype=bool)})

    return sets.mapInPandas(post, "key long, node long, pair boolean, heavy boolean")


def candidate_clusters(postings: DataFrame, folder: str) -> DataFrame:
    """``node``, ``size`` and ``root`` of the sets that may link with another: only with one of the same ``root``.

    ``postings`` has a row for each ``shingle`` of a set, with its ``node`` and ``size`` and how many of them a linked set
    has at ``least``.  Steps on the way are stored in ``folder``.
    """
    shared = stored(shared_postings(postings), f"{folder}/shared")
    entries, lists = shared.select(F.explode("shared").alias("shingle")).agg(F.count("*"), F.approx_count_distinct("shingle")).first()
    keys = stored(candidate_keys(shared, boundary(entries / max(lists, 1))), f"{folder}/keys")
    heads = keys.groupBy("key", "pair").agg(F.min("node").alias("head"), F.max("node").alias("last"), F.max("heavy").alias("any_heavy"))
    heads = heads.where("head <> last and (pair or any_heavy)").select("key", "pair", "head")
    clusters = components(keys.join(heads, ["key", "pair"]).select(F.col("head").alias("a"), F.col("node").alias("b")))
    return stored(clusters.join(shared.select("node", "size"), "node"), f"{folder}/clusters")


def load() -> Column:
    """How many blocks the sets of a cluster fill."""
    return F.greatest(F.count("*") / BLOCK_SETS, F.sum("size") / BLOCK_SHINGLES)


def links(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the first one that links reach from it; diagonal overlaps don't matter."""
    count, sizes = len(sets), np.array([len(s) for s in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], np.repeat(np.arange(count), sizes)[order]
    new = np.concatenate([[True], shingles[1:] != shingles[:-1]])
    number = np.cumsum(new) - 1
    several = np.bincount(number) > 1
    owner, number = owner[several[number]], (np.cumsum(several) - 1)[number[several[number]]]
    overlap = np.zeros((count, count), np.float32)
    for start in range(0, int(several.sum()), LIST_CHUNK):
        a, b = np.searchsorted(number, [start, start + LIST_CHUNK])
        lists = np.zeros((count, int(number[b - 1]) + 1 - start), np.float32)
        lists[owner[a:b], number[a:b] - start] = 1
        overlap += lists @ lists.T
    root = np.full(count, -1)
    for start in range(count):
        if root[start] < 0:
            root[start], reached = start, [start]
            while reached:
                one = reached.pop()
                linked = (100 + PERCENT) * overlap[one].astype(np.int64) >= PERCENT * (sizes[one] + sizes)
                found = np.flatnonzero(linked & (root < 0))
                root[found] = start
                reached += found.tolist()
    return root


def placed(clusters: DataFrame) -> DataFrame:
    """``node`` and the ``places`` where it is compared, for clusters with ``node``, ``root`` and ``size``.

    A cluster beyond ``BLOCK_SETS`` sets or ``BLOCK_SHINGLES`` is dealt into parts of half that size, and every
    two parts meet in one task; small clusters share a task.
    """
    shared_tasks = clusters.count() // BLOCK_SETS + 1
    sizes = clusters.groupBy("root").agg(F.when(load() > 1, F.ceil(2 * load())).otherwise(1).alias("parts"))
    own = F.pmod(F.xxhash64("node"), F.col("parts"))
    place = lambda task, i, j: F.struct("root", task.cast("long").alias("task"), i.cast("long").alias("i"), j.cast("long").alias("j"))
    together = F.array(place(F.pmod(F.xxhash64("root"), F.lit(shared_tasks)), F.lit(-1), F.lit(-1)))
    every = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda o: place(F.col("root"), F.least(own, o), F.greatest(own, o)))
    return clusters.join(sizes, "root").select("node", F.when(F.col("parts") == 1, together).otherwise(every).alias("places"))


def verified(sets: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that hold together all linked sets; ``sets`` is as from ``full_sets``."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("node").sort_values("node")
        out = [pd.DataFrame({"a": [], "b": []}, dtype="int64")]
        for _, own in rows.groupby("root", sort=False):
            nodes = own["node"].to_numpy()
            out.append(pd.DataFrame({"a": nodes, "b": nodes[links(list(own["shingles"]))]}))
        found = pd.concat(out)
        return found[found["a"] != found["b"]]

    met = sets.select("node", "shingles", F.explode("places").alias("at"))
    return met.select("node", "shingles", "at.*").groupBy("task", "i", "j").applyInPandas(compare, "a long, b long")


def similar_groups(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that links reach from the document, its own
    included.  Null texts and texts without words have no shingles and link with nothing.  Repeated
    rows are copies of each other.  A row with a null ``doc_id``
    links only with equal texts.
    """
    folder = run_folder(docs.sparkSession, "similar-groups")
    signed = stored(signatures(docs), f"{folder}/signatures")
    classes = signed.where("n_shingles > 0").groupBy("node", "check").agg(F.min("doc_id").alias("doc_id"))

    def sets_of(placed: DataFrame, name: str) -> DataFrame:
        again = stored(classes.join(placed, "node").select("doc_id", "node", "places"), f"{folder}/{name}")
        return full_sets(keyed_texts(docs).join(small_side(again), "doc_id"))

    least = 2 + F.floor(F.ceil(F.col("n_shingles") * PERCENT / 100) / 20)  # sure(size)
    first = signed.select("node", F.col("n_shingles").alias("size"), least.alias("least"), F.explode("first").alias("shingle"))
    clusters = candidate_clusters(first, f"{folder}/first")
    large = clusters.groupBy("root").agg(load().alias("load")).where("load > 1").select("root")
    if not large.isEmpty():
        chained = sets_of(clusters.join(large, "root", "left_semi").select("node", F.array().cast(PLACES).alias("places")), "chained")
        size = F.size("shingles").cast("long")
        every = chained.select("node", size.alias("size"), F.ceil(size * PERCENT / 100).alias("least"), F.explode("shingles").alias("shingle"))
        clusters = clusters.join(large, "root", "left_anti").unionByName(candidate_clusters(every, f"{folder}/every"))
    groups = components(verified(sets_of(placed(clusters), "compared")))

    nodes = classes.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = nodes.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = nodes.join(named, "root").select("node", "check", "component_id")
    joined = signed.select("doc_id", "n_shingles", "node", "check").join(named, ["node", "check"], "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without those that are near copies of one with a smaller ``doc_id``.

    Of rows that repeat a ``doc_id`` one stays.  Rows with a null ``doc_id`` all stay.
    """
    groups = similar_groups(docs).checkpoint()
    copies = groups.where("component_id <> doc_id").select("doc_id")
    repeated = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    single = docs.join(small_side(copies.union(repeated).distinct(), 1_000_000), "doc_id", "left_anti")
    first = docs.join(small_side(repeated.join(copies, "doc_id", "left_anti")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return single.select(docs.columns).union(first.select(docs.columns))
