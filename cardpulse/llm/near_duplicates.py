"""Groups of near copies, found by minwise tokens and confirmed on word shingles.

A document is the set of its word shingles. Each of several trees puts it in one
node, named by a few minwise tokens, so similar sets tend to share a node. Within a
node all documents are compared on their full sets, and linked ones form components.

A large node is compared in two steps. First it is dealt into parts, each compared
within itself, which joins most near copies at a cost that grows with their number.
Then those outside the node's largest component meet all others, part by part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.llm.common import paired, pieces, read_documents, saved, texts

# Two sets that share 80 % are in no common node once in 1.7 million times.
TREES = 20
TOKENS = 3
# A part of a node has about so many documents at most, and so many shingles.
PART = 1000
PART_SHINGLES = 2_000_000
RANDOM = np.random.default_rng(3).integers(0, 2**63, (2, TREES * TOKENS, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit names of a text's distinct runs of ``words`` words.

    A shorter text is one run. Only A-Z are lower-cased, and only ASCII white
    space separates words.
    """
    parts = [
        np.fromiter(map(xxhash.xxh3_64_intdigest, part.encode("utf-8", "surrogatepass").lower().split()), dtype=np.uint64)
        for part in pieces(text or "")
    ]
    found = np.concatenate(parts) if parts else np.empty(0, dtype=np.uint64)
    size = min(words, len(found))
    if not size:
        return found
    n = len(found) - size + 1
    names = np.full(n, size, dtype=np.uint64)
    for k in range(size):
        names = paired(names, found[k : k + n])
    return np.unique(names)


def tree_nodes(names: np.ndarray) -> np.ndarray:
    """The node of a set in each tree, named by ``TOKENS`` minwise tokens."""
    lowest = np.full(TREES * TOKENS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(names), 4096):
        np.minimum(lowest, ((names[at : at + 4096] ^ RANDOM[0]) * RANDOM[1]).min(axis=1), out=lowest)
    tokens = lowest.reshape(TREES, TOKENS)
    nodes = np.arange(TREES, dtype=np.uint64)
    for k in range(TOKENS):
        nodes = paired(nodes, tokens[:, k])
    return nodes.view(np.int64)


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """Per document: set size, a 128-bit name of the set, and its nodes."""

    def sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                names = shingles(text, words)
                rows.append((len(names), xxhash.xxh3_128_digest(names.tobytes()), tree_nodes(names)))
            sizes, keys, nodes = zip(*rows) if rows else ((), (), ())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": sizes, "set_key": keys, "nodes": nodes})

    kind = dict(docs.dtypes)["doc_id"]
    return texts(docs).mapInPandas(sketched, f"doc_id {kind}, n_shingles long, set_key binary, nodes array<long>")


def full_sets(docs: DataFrame, words: int) -> DataFrame:
    kind = dict(docs.dtypes)["doc_id"]

    def named(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "names": [shingles(t, words).view(np.int64) for t in batch["text"]]})

    return docs.mapInPandas(named, f"doc_id {kind}, names array<long>")


def n_parts(documents: Column, names: Column) -> Column:
    """Into how many parts so many documents with so many shingles are dealt."""
    return F.ceil(F.greatest(documents / PART, names / PART_SHINGLES)).cast("long")


def shared_nodes(sets: DataFrame) -> DataFrame:
    """Nodes of two or more documents: (node, parts, doc_id, n_shingles).

    ``sets`` has doc_id, n_shingles and nodes. Nodes often hold the same
    documents; one of them is enough.
    """
    nodes = sets.select("doc_id", "n_shingles", F.explode("nodes").alias("node"))
    n, members = F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("members")
    sizes = nodes.groupBy("node").agg(n, members, F.sum("n_shingles").alias("names")).where("n > 1")
    chosen = sizes.groupBy("n", "members", "names").agg(F.min("node").alias("node"))
    return nodes.join(chosen.select("node", n_parts(F.col("n"), F.col("names")).alias("parts")), "node").select("node", "parts", "doc_id", "n_shingles")


def by_node(batches: Iterator[pd.DataFrame], work) -> Iterator[pd.DataFrame]:
    """Apply ``work`` to whole nodes of rows sorted by node."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if len(batch):
            # The last node may go on in the next batch.
            last = batch["node"].to_numpy() == batch["node"].iloc[-1]
            rest = batch[last]
            yield work(batch[~last])
    if rest is not None:
        yield work(rest)


def shared_counts(names: list[np.ndarray]) -> np.ndarray:
    """How many members each two of the sets share.

    What many of the sets have is counted by a matrix product, the rest pair by pair.
    """
    n = len(names)
    owner = np.repeat(np.arange(n), [len(x) for x in names])
    _, place, times = np.unique(np.concatenate(names), return_inverse=True, return_counts=True)
    shared = np.zeros((n, n), dtype=np.float64)
    rare = np.nonzero((times[place] > 1) & (times[place] * 16 <= n))[0]
    rare = rare[np.argsort(place[rare], kind="stable")]
    at, who, first = place[rare], owner[rare], np.arange(len(rare))
    for shift in range(1, len(rare)):
        first = first[first + shift < len(rare)]
        first = first[at[first] == at[first + shift]]
        if not len(first):
            break
        np.add.at(shared, (who[first], who[first + shift]), 1.0)
    shared += shared.T
    column = np.cumsum((times > 1) & (times * 16 > n)) - 1
    common = np.nonzero((times[place] > 1) & (times[place] * 16 > n))[0]
    common = common[np.argsort(place[common], kind="stable")]
    at, who = column[place[common]], owner[common]
    for start in range(0, int(at[-1]) + 1 if len(at) else 0, 4096):
        low, high = np.searchsorted(at, [start, start + 4096])
        held = np.zeros((n, int(at[high - 1]) - start + 1), dtype=np.float32)
        held[who[low:high], at[low:high] - start] = 1
        shared += held @ held.T
    return shared


def linked_groups(names: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first one that it reaches over links."""
    shared, sizes = shared_counts(names), np.array([len(x) for x in names])
    np.fill_diagonal(shared, sizes)
    links = 100 * shared >= percent * (sizes[:, None] + sizes - shared)
    group = np.arange(len(names))
    while True:
        lower = np.where(links, group, len(names)).min(axis=1)
        lower = lower[lower]
        if (lower == group).all():
            return group
        group = lower


def links_within(nodes: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Components that a link within a node connects: (a, b).

    ``nodes`` has node, doc_id and component. Each component is given with one
    other at most, so the pairs do not outgrow the rows.
    """
    kind = dict(nodes.dtypes)["doc_id"]

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        component, names, node = rows["component"].to_numpy(), rows["names"].to_list(), rows["node"].to_numpy()
        first = np.arange(len(rows))
        ends = np.append(np.nonzero(node[1:] != node[:-1])[0] + 1, len(rows))
        for start, end in zip(np.append(0, ends[:-1]), ends):
            if end - start > 1:
                first[start:end] = start + linked_groups(names[start:end], percent)
        found = pd.DataFrame({"a": component, "b": component[first]})
        return found[found["a"] != found["b"]].drop_duplicates()

    rows = nodes.join(full, "doc_id").repartition("node").sortWithinPartitions("node", "doc_id")
    return rows.select("node", "component", "names").mapInPandas(lambda batches: by_node(batches, linked), f"a {kind}, b {kind}")


def meeting_all(nodes: DataFrame) -> DataFrame:
    """Smaller nodes in which documents outside a node's largest component meet all others.

    ``nodes`` has node, doc_id, n_shingles and component, and so has the result.
    Nodes with the same largest component are taken as one. Two parts at a time
    form a node, unless both are of the largest component.
    """
    sizes = nodes.groupBy("node", "component").agg(F.count(F.lit(1)).alias("n"))
    main = F.min_by("component", F.struct(-F.col("n"), "component")).alias("main")
    mains = sizes.groupBy("node").agg(main, F.count(F.lit(1)).alias("components")).where("components > 1")
    rows = nodes.join(mains, "node").select("main", "doc_id", "n_shingles", "component").distinct()
    rows = saved(rows.withColumn("inside", F.col("component") == F.col("main")), "apart")
    count = lambda side: n_parts(F.count_if(side), F.coalesce(F.sum(F.when(side, F.col("n_shingles"))), F.lit(0)))
    rows = rows.join(rows.groupBy("main").agg(count(~F.col("inside")).alias("outer"), count(F.col("inside")).alias("inner")), "main")
    dealt = F.xxhash64("doc_id", "main")
    part = F.when(F.col("inside"), F.col("outer") + F.pmod(dealt, "inner")).otherwise(F.pmod(dealt, "outer"))
    others = F.sequence(F.lit(0).cast("long"), F.when(F.col("inside"), F.col("outer")).otherwise(F.col("outer") + F.col("inner")) - 1)
    rows = rows.withColumn("part", part).withColumn("other", F.explode(others))
    # A part meets itself along with any other.
    rows = rows.where((F.col("part") != F.col("other")) | (F.col("outer") + F.col("inner") == 1))
    node = F.xxhash64("main", F.least("part", "other"), F.greatest("part", "other"))
    return rows.select(node.alias("node"), "doc_id", "n_shingles", "component")


def components(links: DataFrame) -> DataFrame:
    """The smallest reachable id of each linked document: (doc_id, component).

    Each round takes the smallest label among a document's neighbours, then
    the label of that label, so long chains halve. Ends when nothing changes.
    """
    edges = saved(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = edges.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("doc_id"), F.least("a", "b").alias("component"))
    labels = saved(labels, "labels")
    while True:
        near = edges.join(labels.withColumnRenamed("doc_id", "b"), "b").groupBy("a").agg(F.min("component").alias("near"))
        step = labels.join(near.withColumnRenamed("a", "doc_id"), "doc_id")
        step = step.select("doc_id", F.col("component").alias("before"), F.least("component", "near").alias("label"))
        jump = labels.select(F.col("doc_id").alias("label"), F.col("component").alias("further"))
        step = saved(step.join(jump, "label").select("doc_id", "before", F.least("label", "further").alias("component")), "labels")
        labels = step.select("doc_id", "component")
        if step.where("component < before").isEmpty():
            return labels


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id and kept.

    Documents are linked when the shared part of their shingle sets is at
    least ``percent`` of the union. ``component_id`` is the smallest doc_id
    reachable over links, and that document is kept. Texts of fewer than
    ``words`` words are one shingle; null, empty and blank texts have none and
    are linked with nothing.

    Documents with equal sets are joined first and go through the trees as one.
    """
    found = saved(sketches(docs, words), "sketches")
    same = found.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first"))
    members = found.join(same, "set_key", "left").withColumn("first", F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(F.col("doc_id")))
    members = saved(members.drop("set_key"), "members")
    sets = members.where("n_shingles > 0 and first = doc_id").select("doc_id", "n_shingles", "nodes").dropDuplicates(["doc_id"])
    nodes = saved(shared_nodes(sets), "nodes")
    # Merged at every size: the ids grow with the documents.
    full = texts(docs).join(nodes.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    full = saved(full_sets(full, words), "sets")
    part = F.xxhash64("node", F.pmod(F.xxhash64("doc_id", "node"), "parts"))
    groups = components(links_within(nodes.select(part.alias("node"), "doc_id", F.col("doc_id").alias("component")), full, percent))
    found = members.select("doc_id", "n_shingles", "first").join(groups.withColumnRenamed("doc_id", "first"), "first", "left")
    found = found.withColumn("group", F.coalesce("component", "first"))
    large = nodes.where("parts > 1")
    if not large.isEmpty():
        large = large.join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
        merged = components(links_within(meeting_all(saved(large, "large-nodes")), full, percent))
        merged = merged.select(F.col("doc_id").alias("group"), F.col("component").alias("merged"))
        found = found.join(merged, "group", "left").withColumn("group", F.coalesce("merged", "group"))
    found = found.select("doc_id", "n_shingles", F.col("group").alias("component_id"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """One document of each group, all columns kept.

    Of rows that repeat a doc_id and its text one stays, so that later steps do
    not take them for two documents.
    """
    kept = near_duplicate_groups(docs, **options).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"])


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their runs of four words."""
    return near_duplicate_groups(read_documents(spark, data_dir), words=4)
