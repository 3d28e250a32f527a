"""Exact copies of documents, found by recipes of content-defined chunks.

A text is cut where its content says so: at the first sentence end after a
least length. Equal passages so give equal chunks wherever they lie. Each chunk
is named by a 64-bit identifier that is verified over the whole corpus, and a
document becomes the ordered list of its chunks' identifiers. Only these short
lists are moved and compared, never the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsewire.llm.linking import left_out, lookup
from pulsewire.sources.store import materialize

# 1,024 characters at least, then up to the next sentence end or the end of the text; 8,192 at most.
CHUNK = r"(?s).{1024,8192}?(?:(?<=[.!?][ \n])|\z)|.{1,8192}"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other character as it is."""
    return F.translate(text, UPPER, LOWER)


def with_recipes(docs: DataFrame) -> DataFrame:
    """doc_id, a row number, the SHA-256 of the normalized text and its recipe, computed once.

    Two different chunks may share a 64-bit identifier. A second hash of each
    chunk shows where that happened; such identifiers, which are next to none
    (about ``n * n / 2**65`` of n chunks), are replaced by one made of both hashes.
    """
    text = docs.select("doc_id", ascii_lower(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("text"))
    chunks = text.select(
        "doc_id", F.sha2("text", 256).alias("text_sha256"), F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0)).alias("chunks")
    )
    named = materialize(
        chunks.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            "text_sha256",
            F.transform("chunks", lambda c: F.xxhash64(c)).alias("names"),
            F.transform("chunks", lambda c: F.xxhash64(F.lit("proof"), c)).alias("proofs"),
        )
    )
    pairs = named.select(F.explode(F.arrays_zip("names", "proofs")).alias("chunk")).select("chunk.*")
    shared = pairs.groupBy("names").agg(F.min("proofs").alias("low"), F.max("proofs").alias("high")).where("low != high")
    clashes = [r.names for r in shared.select("names").collect()]
    recipe = F.col("names")
    if clashes:
        recipe = F.zip_with(
            "names", "proofs", lambda name, proof: F.when(name.isin(clashes), F.xxhash64(name, proof)).otherwise(name)
        )
    return named.select("row", "doc_id", "text_sha256", recipe.alias("recipe"))


def copy_groups(recipes: DataFrame) -> DataFrame:
    """The groups of rows with equal recipes: recipe, text_sha256, keep (doc_id and row) and group_size.

    Afterwards the texts' SHA-256 confirms that each group holds one text; a group
    where the smallest and the largest differ is split by it.
    """
    sizes = [F.max(F.struct("doc_id", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size")]
    groups = materialize(recipes.groupBy("recipe").agg(F.min("text_sha256").alias("text_sha256"), F.max("text_sha256").alias("largest"), *sizes))
    mixed = groups.where("text_sha256 != largest").select("recipe")
    if mixed.isEmpty():
        return groups.drop("largest")
    apart = lookup(recipes, mixed, ["recipe"], "left_semi").groupBy("recipe", "text_sha256").agg(*sizes)
    return groups.where("text_sha256 = largest").drop("largest").union(apart)


def find_copies(docs: DataFrame) -> DataFrame:
    """Mark exact copies in ``docs`` (doc_id, text; other columns are ignored).

    Texts are equal when identical after lower-casing A to Z; null counts as
    empty. Returns for each row doc_id, keep_id (the largest doc_id of its
    copies), group_size, kept and text_sha256. One row of each group is kept, also
    when rows repeat a doc_id; a null doc_id is kept only if all are null.
    """
    recipes = with_recipes(docs)
    return lookup(recipes, copy_groups(recipes), ["recipe", "text_sha256"]).select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        "text_sha256",
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of exact copies, and all its columns.

    The largest doc_id stays, a null one only if all are null. Rows may repeat
    both id and text; one of them stays. Null and empty texts are copies of each other.
    """
    found = find_copies(docs).where("group_size > 1").groupBy(F.col("doc_id").alias("id"), F.col("text_sha256").alias("content"))
    rows = materialize(found.agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("n")))
    sha = F.sha2(ascii_lower(F.coalesce(F.col("text").cast("string"), F.lit(""))), 256)
    return left_out(docs, sha, rows.where("not kept"), rows.where("kept and n > 1"))
