"""Secrets in text: fixed patterns, and random-looking strings by character models.

Two Markov models of neighbouring characters are counted from labelled samples:
one from strings that the patterns mark as secret values, one from ordinary words and
identifiers. A longer string whose log-likelihood ratio speaks for the first
is reported too. All steps are Spark expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsewire.llm.linking import hash_sample

ASSIGN = r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}"
KINDS = ["assign", "access", "hex", "random"]
# Characters of keys and identifiers; a string is judged by the pairs it is made of.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
STRING = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{%d,}"


def once(rows: DataFrame, **columns: Column) -> DataFrame:
    """``rows`` with only doc_id and ``columns``, each computed once however often later steps use it.

    Spark copies an expression into every later use unless an operator such as
    this one-row ``inline`` stands between.
    """
    return rows.select("doc_id", F.inline(F.array(F.struct(*(c.alias(name) for name, c in columns.items())))))


def located(gaps: Column, found: Column) -> Column:
    """(start, end, match) in code points of the matches ``found``, given the parts of text between them."""
    none = F.expr("cast(array() as array<struct<start:int,end:int,match:string>>)")
    parts = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found, lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match")))
    return F.aggregate(
        parts,
        F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda done, p: F.struct(
            (done.at + p.gap + F.length(p.match)).alias("at"),
            F.array_append(
                done.spans,
                F.struct((done.at + p.gap).alias("start"), (done.at + p.gap + F.length(p.match)).alias("end"), p.match.alias("match")),
            ).alias("spans"),
        ),
        lambda done: done.spans,
    )


def train_random_model(docs: DataFrame, sample_docs: int = 5000, least: int = 8) -> list[float]:
    """Log-likelihood ratios of all character pairs: random strings against ordinary ones.

    The sample is the ``sample_docs`` distinct texts with the lowest hash. Strings that a
    pattern marks as secret are labelled random, all others ordinary, and each distinct
    string counts once. Pairs are smoothed by one, so a pair never seen speaks for neither side.
    """
    text = F.coalesce("text", F.lit(""))
    sample = hash_sample(docs.select("doc_id", text.alias("text")), F.xxhash64("text"), sample_docs)
    values = F.filter(F.regexp_extract_all("text", F.lit(ASSIGN), F.lit(1)), lambda v: F.length(v) >= 8)
    known = F.concat(values, *(F.regexp_extract_all("text", F.lit(p), F.lit(0)) for p in (ACCESS, HEX)))
    words = F.array_distinct(F.regexp_extract_all("text", F.lit(STRING % least), F.lit(0)))
    strings = once(sample, known=known, words=words).select("known", F.explode("words").alias("string"))
    labelled = strings.groupBy("string").agg(F.max(F.exists("known", lambda k: F.contains(F.col("string"), k)).cast("int")).alias("random"))
    pairs = labelled.select(
        "random", F.explode(F.expr("transform(sequence(1, length(string) - 1), i -> substring(string, i, 2))")).alias("pair")
    )
    counted = pairs.groupBy("pair").agg(F.sum("random").alias("yes"), F.sum(1 - F.col("random")).alias("no")).collect()
    size = len(ALPHABET)
    count = {"yes": [[1.0] * size for _ in ALPHABET], "no": [[1.0] * size for _ in ALPHABET]}
    for row in counted:
        a, b = (ALPHABET.index(c) for c in row.pair)
        count["yes"][a][b] += row.yes
        count["no"][a][b] += row.no
    return [
        math.log(count["yes"][a][b] / sum(count["yes"][a])) - math.log(count["no"][a][b] / sum(count["no"][a]))
        for a in range(size)
        for b in range(size)
    ]


def random_score(string: Column, ratios: list[float]) -> Column:
    """Log-likelihood ratio of ``string``: above 0 it is likelier a random string than an ordinary one."""
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<double>")
    places = F.transform(F.split(string, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    pairs = F.zip_with(F.slice(places, F.lit(1), F.size(places) - 1), F.slice(places, F.lit(2), F.size(places) - 1), lambda a, b: a * len(ALPHABET) + b)
    return F.aggregate(pairs, F.lit(0.0), lambda total, pair: total + F.get(table, pair))


def find_secrets(docs: DataFrame, ratios: list[float] | None = None, least: int = 20, margin: float = 12.0) -> DataFrame:
    """Places of secrets in ``docs`` (doc_id, text; other columns are ignored).

    Returns doc_id and ``spans``: an array of (start, rank, kind, end), ordered by
    start and then kind; places are code points, ends exclusive. Kinds are assign
    (a value of 8 or more characters given to a name such as password), access (key ids),
    hex (32 or more digits) and random: other strings of ``least`` or more characters
    with a digit whose score is ``margin`` or more and that touch no span of another kind. Null
    texts count as empty and have no spans; repeated rows give repeated results.
    """
    if ratios is None:
        ratios = train_random_model(docs)
    patterns = {"assign": ASSIGN, "access": ACCESS, "hex": HEX, "random": STRING % least}
    text, empty = F.col("text"), F.expr("cast(array() as array<string>)")
    has = {f"has_{kind}": text.rlike(pattern) for kind, pattern in patterns.items()}
    marked = once(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), text=text, **has)
    parts = {}
    for kind, pattern in patterns.items():
        # Texts without a match, which are most, are searched only once.
        there = F.col(f"has_{kind}")
        parts[f"{kind}_found"] = F.when(there, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(empty)
        parts[f"{kind}_gaps"] = F.when(there, F.split(text, pattern, -1)).otherwise(empty)
    parts["values"] = F.when(F.col("has_assign"), F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(1))).otherwise(empty)
    spans = {kind: located(F.col(f"{kind}_gaps"), F.col(f"{kind}_found")) for kind in patterns}
    found = once(once(marked, **parts), values=F.col("values"), **spans)

    def named(kind: str) -> Column:
        return F.transform(
            kind,
            lambda s: F.struct(s.start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"), s.end.alias("end")),
        )

    # A value that is too short still ends its match, and only then drops out.
    long_enough = F.filter(F.zip_with(named("assign"), "values", lambda s, v: F.when(F.length(v) >= 8, s)), lambda s: s.isNotNull())
    base = once(found, base=F.concat(long_enough, named("access"), named("hex")), random=F.col("random"))
    likely = F.filter(
        "random",
        lambda s: s.match.rlike("[0-9]")
        & ~F.exists("base", lambda b: (b.start < s.end) & (s.start < b.end))
        & (random_score(s.match, ratios) >= margin),
    )
    more = once(base, base=F.col("base"), random=likely)
    return more.select("doc_id", F.array_sort(F.concat("base", named("random"))).alias("spans"))


def secret_digests(docs: DataFrame) -> DataFrame:
    """Counts and digests of the spans that :func:`find_secrets` returns."""
    spans = once(find_secrets(docs), spans=F.col("spans"))
    joined = lambda array: F.array_join(F.transform(array, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    number = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")
    return spans.select(
        "doc_id",
        *(number(kind) for kind in KINDS),
        F.sha2(joined(F.filter("spans", lambda s: s.kind != "random")), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
