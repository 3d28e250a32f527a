"""A dataset manifest: a tree of digests that proves for each document that it belongs and is unchanged.

Documents are numbered within their source, and every 16 consecutive digests are
hashed into their parent until one is left for the source; the sources' digests
are joined likewise into the root. One conditional aggregate per slot spreads the
children of a parent into columns. All columns in a row give the parent's digest,
and all but a child's own give its siblings, which are its proof at that level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsewire.llm.linking import lookup
from pulsewire.sources.store import materialize

FANOUT = 16
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
SLOTS = [f"slot_{i}" for i in range(FANOUT)]


def sealed(*values: Column) -> Column:
    """Digest of ``values``: each as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Number ``rows`` from 0 within each ``tree``, by ``order`` (nulls first), as column ``node``.

    The rows are dealt by ranges of (tree, order), so a large tree is spread over
    many tasks; only one count for each tree in each range is added up.
    """
    keys = ["tree", *order]
    placed = materialize(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id()))
    placed = placed.withColumn("range", F.shiftright("at", 33))
    counts = placed.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("tree", "range", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return lookup(placed, starts, ["tree", "range"]).withColumn("node", F.col("at") + F.col("shift")).drop("at", "range", "shift")


def beside(slots: list[str]) -> Column:
    """The digests in ``slots`` in a row; empty slots add nothing."""
    return F.concat(F.lit(""), *(F.coalesce(F.col(s)["digest"], F.lit("")) for s in slots))


def parents(nodes: DataFrame) -> DataFrame:
    """Every 16 consecutive nodes of a tree as one row, with ``child`` of each in its slot, and their digest.

    A tree that has one node left keeps it as it is.
    """
    slot = F.col("node") % FANOUT
    spread = nodes.groupBy("tree", F.shiftright("node", 4).alias("node")).agg(
        *(F.first(F.when(slot == i, F.col("child")), ignorenulls=True).alias(name) for i, name in enumerate(SLOTS))
    )
    alone = (F.col("node") == 0) & F.col("slot_1").isNull()
    rows = spread.withColumn("alone", alone)
    return materialize(rows.withColumn("digest", F.when(F.col("alone"), F.col("slot_0.digest")).otherwise(F.sha2(beside(SLOTS), 256))))


def grown(leaves: DataFrame) -> list[DataFrame]:
    """All levels above ``leaves`` (tree, node, child), up to the one where each tree has a single node."""
    levels = [parents(leaves)]
    while levels[-1].agg(F.max("node")).first()[0]:
        levels.append(parents(levels[-1].select("tree", "node", F.struct("digest").alias("child"))))
    return levels


def descended(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves again: ``child``, with its ``path`` and the other columns of its tree in ``tops``.

    ``tops`` has tree, path (the way from the tree's top to the root) and any other columns. A path
    holds, from the leaf upwards, the digests before and after the node among its siblings.
    """
    steps = tops.withColumn("node", F.lit(0).cast("bigint"))
    others = [c for c in tops.columns if c not in ("tree", "path")]
    for level in reversed(levels):
        children = F.array(
            *(
                F.struct(F.lit(i).alias("slot"), F.col(name).alias("child"), beside(SLOTS[:i]).alias("before"), beside(SLOTS[i + 1 :]).alias("after"))
                for i, name in enumerate(SLOTS)
            )
        )
        met = level.join(steps, ["tree", "node"])
        each = met.select("tree", "node", "alone", "path", *others, F.explode(children).alias("c")).where("c.child is not null")
        path = F.when(F.col("alone"), F.col("path")).otherwise(F.concat(F.array(F.struct("c.before", "c.after")), F.col("path")))
        steps = each.select("tree", (F.col("node") * FANOUT + F.col("c.slot")).alias("node"), path.alias("path"), *others, F.col("c.child").alias("child"))
        if level is not levels[0]:
            steps = steps.drop("child")
    return steps


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from ``leaf`` and its siblings."""
    return F.aggregate(path, leaf, lambda mine, step: F.sha2(F.concat(step.before, mine, step.after), 256))


def verify_manifest(docs: DataFrame, found: str = "text") -> DataFrame:
    """Build the manifest of ``docs`` and check the texts in column ``found`` against it.

    ``docs`` has doc_id, source, lang, n_chars and text, which the digests
    cover; other columns are ignored. Leaves are ordered by doc_id within each
    source (null first; rows that share a doc_id by digest). Null is a value of its
    own, unlike empty text, and null sources form one source, which comes first.
    An empty table gives an empty result.

    Returns for each row doc_id, leaf, subroot (its source's digest), root,
    proof_sha256 (of all siblings from the leaf up), folded_root (from the found
    text and the siblings) and verified: whether that is the root.
    """
    leaf = sealed(*(F.col(f) for f in FIELDS))
    now = sealed(*(F.col(found if f == "text" else f) for f in FIELDS))
    # A text key that orders sources by code point, null first.
    tree = F.coalesce(F.concat(F.lit("+"), F.col("source").cast("string")), F.lit(""))
    leaves = docs.select(tree.alias("tree"), "doc_id", leaf.alias("digest"), now.alias("found"))
    ordered = numbered(materialize(leaves), ["doc_id", "digest"])
    sources = grown(ordered.select("tree", "node", F.struct("doc_id", "digest", "found").alias("child")))

    subroots = sources[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source_tree"), "digest")
    joined = grown(numbered(subroots, ["source_tree"]).select("tree", "node", F.struct("source_tree", "digest").alias("child")))
    root = joined[-1].select("tree", F.col("digest").alias("root"), F.expr("cast(array() as array<struct<before:string,after:string>>)").alias("path"))
    tops = descended(joined, root).select(F.col("child.source_tree").alias("tree"), "path", "root", F.col("child.digest").alias("subroot"))

    rows = descended(sources, tops)
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step.before, step.after)), "")
    proved = rows.select(
        "child.doc_id",
        F.col("child.digest").alias("leaf"),
        "subroot",
        "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        folded(F.col("child.found"), F.col("path")).alias("folded_root"),
    )
    return proved.withColumn("verified", F.col("folded_root") == F.col("root"))
