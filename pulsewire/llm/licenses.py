"""Licence statements in text, found by the rare words of known notices and their places.

An index holds, for each notice, the few of its words that are rarest in the
corpus, with their places. Such words in a document vote for where a notice would
begin; where enough of them agree, and the notice's key phrase stands at its
place too, the licence is reported. Fixed phrases are reported wherever they
stand. All steps are Spark expressions and joins.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsewire.llm.copies import ascii_lower
from pulsewire.llm.secrets import once
from pulsewire.sources.store import materialize

# Everything but ASCII letters, digits and characters beyond ASCII separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Phrases that are reported at every place, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Usual notices: label, words of the notice, and the key phrase without which it does not hold.
NOTICES = [
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license"),
    ("apache-2.0", "you may not use this file except in compliance with the license", "in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    ("bsd", "released under the bsd license", "bsd license"),
    ("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial", "attribution noncommercial"),
    ("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike", "attribution sharealike"),
    ("cc0", "to the public domain worldwide", "public domain"),
    ("gpl", "this work is licensed under the gnu general public license version", "general public license"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu", "redistribute it"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy", "free of charge"),
    ("mpl-2.0", "subject to the terms of the mozilla public license", "mozilla public license"),
]


def word_line(text: Column) -> Column:
    """The words of ``text``, lower-cased from A to Z, each between single spaces (null: none)."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS, " ")), F.lit(" "))


def starts(line: Column, phrase: str) -> Column:
    """Numbers of the words at which ``phrase`` begins, overlapping places included."""
    parts = F.split(line, f"(?<= )(?={phrase} )", -1)
    spaces = F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), lambda p: F.length(p) - F.length(F.replace(p, F.lit(" "), F.lit(""))))
    none = F.expr("cast(array() as array<int>)")
    # The space before the first word belongs to no word.
    places = F.aggregate(
        spaces,
        F.struct(F.lit(-1).alias("at"), none.alias("found")),
        lambda done, n: F.struct((done.at + n).alias("at"), F.array_append(done.found, done.at + n).alias("found")),
        lambda done: done.found,
    )
    return F.when(F.contains(line, F.lit(f" {phrase} ")), places).otherwise(none)


def strings(values: list[str]) -> Column:
    return F.array(*(F.lit(v) for v in values))


def rare_words(docs: DataFrame, notices: list[tuple[str, str, str]], rare: int) -> list[list[str]]:
    """The ``rare`` words of each notice with the highest inverse document frequency over all ``docs``."""
    vocabulary = sorted({w for _, notice, _ in notices for w in notice.split()})
    held = F.array_intersect(F.split(word_line(F.col("text")), " "), strings(vocabulary))
    counts = docs.select(F.explode(held).alias("word")).groupBy("word").count().collect()  # one row per word of the notices
    total, frequency = max((r["count"] for r in counts), default=0) + 1, {r.word: r["count"] for r in counts}
    idf = {w: math.log((total + 1) / (frequency.get(w, 0) + 1)) for w in vocabulary}
    return [sorted(sorted(set(notice.split())), key=lambda w: -idf[w])[:rare] for _, notice, _ in notices]


def find_licenses(docs: DataFrame, notices: list[tuple[str, str, str]] = NOTICES, rare: int = 3, agree: int = 2) -> DataFrame:
    """Licence statements in ``docs`` (doc_id, text; other columns are ignored).

    A notice is found where ``agree`` or more of its ``rare`` rarest words and its
    key phrase stand as far from each other as in the notice. Null texts count as empty and hold
    no words; repeated rows give repeated results; an empty table gives none.

    Returns doc_id, n_words, phrases (each place of a fixed phrase: token and at,
    the number of its first word), notices (each licence found by its notices: label
    and share, the largest share of a notice's rare words that agree).
    """
    rarest = rare_words(docs, notices, rare)
    words_wanted = sorted({w for words in rarest for w in words})
    keys = sorted({key for _, _, key in notices} | set(PHRASES))
    lines = once(docs, line=word_line(F.col("text")))
    words = F.split(F.trim("line"), " ")
    cut = once(lines, line=F.col("line"), words=words, rare=F.array_intersect(words, strings(words_wanted)))

    def places(phrase: str) -> Column:
        return F.transform(starts(F.col("line"), phrase), lambda at: F.struct(F.lit(phrase).alias("token"), at.alias("at")))

    spots = F.filter(
        F.transform("words", lambda w, i: F.when(F.array_contains("rare", w), F.struct(w.alias("token"), i.alias("at")))), lambda s: s.isNotNull()
    )
    found = once(
        cut,
        n_words=F.when(F.trim("line") == "", 0).otherwise(F.size("words")).cast("bigint"),
        phrases=F.concat(*map(places, keys)),
        # Most texts hold too few of the words, and none of their places is needed.
        rare=F.when(F.size("rare") >= agree, spots).otherwise(F.expr("cast(array() as array<struct<token:string,at:int>>)")),
    )
    found = materialize(found.withColumn("row", F.monotonically_increasing_id()))

    postings = []
    for number, ((label, notice, key), chosen) in enumerate(zip(notices, rarest, strict=True)):
        places_in_notice = notice.split()
        postings += [(w, i, number, label, len(chosen), 1 << chosen.index(w)) for i, w in enumerate(places_in_notice) if w in chosen]
        words_before = notice[: f" {notice} ".index(f" {key} ")].count(" ")
        postings.append((key, words_before, number, label, len(chosen), 0))
    index = docs.sparkSession.createDataFrame(postings, "token string, offset int, notice int, label string, wanted int, bit bigint")
    votes = found.where(F.size("rare") > 0).select("row", F.explode(F.concat("rare", "phrases")).alias("spot")).select("row", "spot.*")
    placed = votes.join(index, "token").groupBy("row", "notice", "label", "wanted", (F.col("at") - F.col("offset")).alias("start")).agg(
        F.bit_count(F.bit_or("bit")).alias("agreeing"), F.max((F.col("bit") == 0).cast("int")).alias("key")
    )
    verified = placed.where((F.col("agreeing") >= agree) & (F.col("key") == 1))
    by_label = verified.groupBy("row", "label").agg(F.max(F.col("agreeing") / F.col("wanted")).alias("share"))
    by_row = by_label.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("label", "share"))).alias("notices"))
    fixed = F.filter("phrases", lambda p: p.token.isin(list(PHRASES)))
    none = F.expr("cast(array() as array<struct<label:string,share:double>>)")
    return found.select("row", "doc_id", "n_words", fixed.alias("phrases")).join(by_row, "row", "left").select(
        "doc_id", "n_words", "phrases", F.coalesce("notices", none).alias("notices")
    )


def license_digests(docs: DataFrame) -> DataFrame:
    """Counts, places and labels of the statements that :func:`find_licenses` returns.

    ``score`` is the largest share of a notice's rare words that agree, or 0.5 where only fixed phrases were found.
    """
    found = find_licenses(docs)
    label = F.create_map(*(F.lit(x) for pair in PHRASES.items() for x in pair))
    base = F.transform("phrases", lambda p: F.element_at(label, p.token))
    places = F.transform("phrases", lambda p: p.at.cast("bigint"))
    shares = F.transform("notices", lambda n: n.share)
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        listed(base).alias("base_labels"),
        listed(F.concat(base, F.transform("notices", lambda n: n.label))).alias("labels"),
        F.greatest(F.coalesce(F.array_max(shares), F.lit(0.0)), F.when(F.size("phrases") > 0, 0.5).otherwise(0.0)).alias("score"),
    )
