"""Similar documents by exact Jaccard similarity of their word shingles.

Two sets whose similarity reaches the threshold differ in few elements for
their size. The universe of shingles is cut by hash into more segments than two
such sets can differ in, so some segment is the same in both (pigeonhole). Each
set is indexed by the contents of its segments; sets that share one are
compared exactly.

Sets are indexed by size band: a set uses the segments of its own band and of
the next, so that similar sets, which lie at most one band apart, always share
a scheme. Segments with few telling shingles, those that are not part of a passage
that very many documents share, would bring together unrelated sets, so they are
left out as far as a set can spare them; a scheme has more segments than it needs
to make up for that.
Where it costs less than further segments, some segments also match when one
shingle is missing (one-deletion neighbourhood), which absorbs two differences.

These entries find families of similar sets. Sets of different families meet only if
they share one of their rarest shingles: each set leaves out as many of its most
frequent ones as any similar set must share with it, less one (prefix filter).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsewire.llm.linking import components, hash_sample, left_out, lookup
from pulsewire.llm.segments import WHITE, blocks, cut, small_batches, sums, text_bytes, word_starts
from pulsewire.sources.store import materialize

U = np.uint64
# Entries that meet in one task at once; a worker takes about 100 bytes for each.
ENTRIES_PER_GROUP = 1_000_000
# Texts that one task turns into sets at least; fewer would not make up for the start of a task.
TEXTS_PER_TASK = 1000
# Shingles whose frequency is known to all tasks, 12 bytes each. The others count as equally rare.
RANKED_SHINGLES = 1_000_000


def mix_bits(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection for a given salt)."""
    x = x + U((0x9E3779B97F4A7C15 * (salt + 1)) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending, in a row; and the offset of each text's set.

    A-Z counts as a-z, and words lie between ASCII white space. A text with fewer
    than ``words`` words is one shingle; one without words has none.
    """
    data, offsets = text_bytes(texts)
    data = np.where((data >= 65) & (data <= 90), data | 32, data).astype(np.uint8)
    segments, codes, places = cut(data, offsets, word_starts(data))
    hashes = np.array([xxhash.xxh64_intdigest(s) if (s := x.strip(b" \t\n\v\f\r")) else 0 for x in segments.to_pylist()], U)
    flat = hashes[codes] if len(codes) else np.zeros(0, U)
    real = flat != 0
    places = np.append(0, np.cumsum(real))[places]
    flat = flat[real]
    counts = np.diff(places)
    # Each shingle starts at a word; texts shorter than a shingle have one, made of all their words.
    n_shingles = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(counts)), n_shingles)
    first = np.arange(len(text)) - np.repeat(np.cumsum(n_shingles) - n_shingles, n_shingles) + places[:-1][text]
    short = np.minimum(counts, words)[text]
    value = mix_bits(short.astype(U), 1)
    padded = np.append(flat, np.zeros(words, U))
    for i in range(words):
        value = np.where(i < short, mix_bits(value * U(31) + padded[first + i]), value)
    order = np.lexsort((value, text))
    value, text = value[order], text[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
    ends = np.append(0, np.cumsum(np.bincount(text[new], minlength=len(counts)))) if len(counts) else np.zeros(1, np.int64)
    return value[new], ends.astype(np.int64)


@lru_cache(maxsize=None)
def band_starts(percent: int, upto: int) -> tuple[int, ...]:
    """First set size of each band: a set of one band has no similar set more than one band below."""
    starts = [1]
    while starts[-1] <= upto:
        starts.append(max(starts[-1] + 1, (starts[-1] - 1) * 100 // percent + 1))
    return tuple(starts)


@lru_cache(maxsize=None)
def scheme(band: int, percent: int) -> tuple[int, int, int]:
    """Segments, how many of them also match with one shingle missing, and spare segments of a band.

    Sets of at most ``largest`` shingles that reach the threshold differ in at
    most ``differ`` shingles. No match would take one difference in each plain
    segment and two in each one-deletion segment, so segments plus one-deletion
    segments must exceed ``differ`` plus the spare ones. Among the splits, the one
    with the fewest index entries wins, counting expected chance matches as entries.
    """
    size = 2
    while len(starts := band_starts(percent, size)) < band + 2:
        size *= 2
    largest = starts[band + 1] - 1
    differ = 2 * largest * (100 - percent) // (100 + percent)
    best = None
    for deletion in range(min(4, differ) + 1):
        spare = 0
        while True:
            segments = max(1, differ + 1 + spare - deletion)
            mean = 0.85 * starts[band] / segments
            thin = segments * (1 + mean) * math.exp(-mean)
            if segments <= deletion or spare >= thin + 3 * math.sqrt(thin) or spare > differ:
                break
            spare += 1
        if segments <= deletion and deletion:
            continue
        cost = (segments - deletion) + deletion * (1 + mean) + 20 * segments * math.exp(-mean) * (1 + mean + mean * mean / 2)
        if best is None or cost < best[0]:
            best = cost, segments, deletion, spare
    return best[1:]


def signatures(shingles: np.ndarray, ends: np.ndarray, percent: int, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index entries of all sets as 64-bit values, and for each the number of its set.

    ``frequent`` lists shingles (ascending) that do not count as telling.
    """
    sizes = np.diff(ends)
    if not len(shingles):
        return np.zeros(0, U), np.zeros(0, np.int64)
    starts = np.array(band_starts(percent, int(sizes.max())))
    own = np.searchsorted(starts, sizes, "right") - 1
    starts_after = np.array(band_starts(percent, 4 * int(sizes.max()) + 4))[1:]
    values, owners = [], []
    telling = np.ones(len(shingles), bool)
    if len(frequent):
        telling = frequent[np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)] != shingles
    for step in (0, 1):
        used = np.flatnonzero(sizes > 0)
        band = own[used] + step
        plans = np.array([scheme(int(b), percent) for b in band])
        segments, deletion, _ = plans.T
        base = np.cumsum(segments) - segments
        at = np.repeat(np.arange(len(used)), sizes[used])
        place = (mix_bits(shingles, 2) % segments[at].astype(U)).astype(np.int64) + base[at]
        total = int(segments.sum())
        order = np.argsort(place, kind="stable")
        bounds = np.append(0, np.cumsum(np.bincount(place, minlength=total)))
        spread = mix_bits(shingles, 3)
        running = np.append(U(0), np.cumsum(spread[order], dtype=U))
        content = running[bounds[1:]] - running[bounds[:-1]]
        owner = np.repeat(np.arange(len(used)), segments)
        number = np.arange(total) - base[owner]
        loose = number < deletion[owner]
        label = mix_bits(number.astype(U) + (band[owner].astype(U) << U(32)), 4)
        # Sets that share this scheme and reach the threshold differ in at most ``differ`` shingles for the
        # size of this one, so it may leave out as many segments as are more than that takes.
        size = sizes[used]
        partner = np.minimum(size * 100 // percent, starts_after[band] - 1)
        differ = (100 - percent) * (size + partner) // (100 + percent)
        spare = segments + deletion - 1 - differ
        # It leaves out segments with fewer than two shingles, then those with no telling one, then those with
        # fewer than two; each step only if all it takes can be spared. What a pair can lose is then never
        # more than either set can spare. A one-deletion segment absorbs two differences, so it weighs two.
        keep = np.ones(total, bool)
        count, told = np.diff(bounds), np.bincount(place[telling], minlength=total)
        ends_of, weight = np.append(base, total), 1 + loose.astype(np.int64)
        for least in (0, 1, 2):
            # With one shingle missing, a segment may meet one that has a shingle less.
            thin = (count < 2 + loose) | (told < least + (loose if least else 0))
            spared = sums(thin * weight, ends_of) <= spare
            keep = np.where(spared[owner], (count >= 2) & (told >= least), keep)
        every = sums((count < 2 + loose) * weight, ends_of) > spare
        values.append(mix_bits(content ^ label)[keep])
        owners.append(used[owner[keep]])
        missing = loose[place] & keep[place] & ((np.diff(bounds)[place] > 2) | every[at])
        values.append(mix_bits((content[place] - spread) ^ label[place])[missing])
        owners.append(used[at[missing]])
    return np.concatenate(values), np.concatenate(owners)


def rarest(
    shingles: np.ndarray, ends: np.ndarray, percent: int, frequent: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The rarest shingles of each set, and for each the number of its set; similar sets share at least one.

    ``frequent`` lists shingles (ascending) with their ``counts``; all others are rarer. A set
    shares at least ``percent`` % of its shingles with a similar one. If all sets order their
    shingles alike, the rarest shared one is therefore among the first of both.
    """
    sizes = np.diff(ends)
    owners = np.repeat(np.arange(len(sizes)), sizes)
    count = np.zeros(len(shingles), np.int64)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
        count = np.where(frequent[at] == shingles, counts[at], 0)
    order = np.lexsort((shingles, count, owners))
    first = sizes - (percent * sizes + 99) // 100 + 1
    keep = np.arange(len(shingles)) - np.repeat(ends[:-1], sizes) < np.repeat(first, sizes)
    return shingles[order[keep]], owners[keep]


def packed(entries: np.ndarray) -> np.ndarray:
    """The low 48 bits of each index entry as bytes; entries that then agree by chance cost one comparison."""
    return np.ascontiguousarray(entries, "<u8").view(np.uint8).reshape(-1, 8)[:, :6]


def unpacked(raw: list[bytes]) -> np.ndarray:
    flat = np.frombuffer(b"".join(raw), np.uint8).reshape(-1, 6)
    out = np.zeros((len(flat), 8), np.uint8)
    out[:, :6] = flat
    return out.reshape(-1).view("<u8")


def _index(words: int, percent: int, frequent: np.ndarray):
    """(doc_id, node, text) to the size of each document's set and its packed index entries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in blocks(batch.column("text")):
                shingles, ends = shingle_sets(batch.column("text")[i:j], words)
                values, owners = signatures(shingles, ends, percent, frequent)
                # Slices are bytes: Arrow never releases memory views that it converts.
                raw = packed(values[np.argsort(owners, kind="stable")]).tobytes()
                places = 6 * np.append(0, np.cumsum(np.bincount(owners, minlength=j - i)))
                parts = [raw[a:b] for a, b in zip(places[:-1], places[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[i:j], batch.column("node")[i:j], pa.array(np.diff(ends), pa.int64()), pa.array(parts, pa.binary())],
                    names=["doc_id", "node", "n_shingles", "content"],
                )

    return run


def _scatter(groups: int, star: bool):
    """Deal index entries out to ``groups`` groups, packed.

    With ``star``, of the nodes that share an entry in a batch one goes on, and the
    others are linked to it here; so a value that very many documents share
    arrives at most once from each batch. Otherwise each node goes on once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column("content").to_pylist()
            values = unpacked(parts)
            nodes = np.repeat(batch.column("node").to_numpy(), [len(x) // 6 for x in parts])
            if star:
                _, first, which = np.unique(values, return_index=True, return_inverse=True)
                again = first[which] != np.arange(len(values))
                near = _counted(nodes[again], nodes[first[which[again]]], np.ones(again.sum(), np.int64))
                values, nodes = values[~again], nodes[~again]
            else:
                near = np.zeros((3, 0), np.int64)
                order = np.lexsort((nodes, values))
                values, nodes = values[order], nodes[order]
                new = np.append(True, (values[1:] != values[:-1]) | (nodes[1:] != nodes[:-1]))[: len(values)]
                values, nodes = values[new], nodes[new]
            group = (values % U(groups)).astype(np.int64)
            order = np.argsort(group, kind="stable")
            bounds = np.searchsorted(group[order], np.arange(groups + 1))
            rows = [
                (g, packed(values[x]).tobytes(), nodes[x].tobytes(), near[:, g::groups].tobytes())
                for g in range(groups)
                if len(x := order[bounds[g] : bounds[g + 1]]) or near[:, g::groups].size
            ]
            if rows:
                g, v, n, e = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(g, pa.int32()), *(pa.array(x, pa.binary()) for x in (v, n, e))], names=["part", "entries", "nodes", "near"]
                )

    return run


def _counted(a: np.ndarray, b: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Distinct pairs of different nodes, smaller first, with the sum of ``n`` of each: three rows."""
    a, b = np.minimum(a, b), np.maximum(a, b)
    order = np.lexsort((b, a))
    order = order[a[order] != b[order]]
    a, b, n = a[order], b[order], n[order]
    if not len(a):
        return np.zeros((3, 0), np.int64)
    first = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])))
    return np.stack([a[first], b[first], np.add.reduceat(n, first)])


def _meet(star: bool):
    """Pairs of nodes that share an index entry of a group, with the number of such entries.

    With ``star``, the nodes of an entry are paired with the first of them, else all with each other.
    """

    def run(table: pa.Table) -> pa.Table:
        values = unpacked(table.column("entries").to_pylist())
        nodes = np.frombuffer(b"".join(table.column("nodes").to_pylist()), np.int64)
        pairs = [np.frombuffer(x, np.int64).reshape(3, -1) for x in table.column("near").to_pylist()]
        order = np.lexsort((nodes, values))
        values, nodes = values[order], nodes[order]
        if not star:  # A family arrives once from each batch.
            once = np.append(True, (values[1:] != values[:-1]) | (nodes[1:] != nodes[:-1]))[: len(values)]
            values, nodes = values[once], nodes[once]
        new = np.append(True, values[1:] != values[:-1])[: len(values)]
        head = np.flatnonzero(new)[np.cumsum(new) - 1] if len(values) else np.zeros(0, np.int64)
        rank = np.arange(len(values)) - head
        for back in range(1, int(rank.max(initial=0)) + 1):
            of = np.flatnonzero(rank > 0 if star else rank >= back)
            pairs.append(np.stack([nodes[of], nodes[head[of] if star else of - back], np.ones(len(of), np.int64)]))
            if star:
                break
            if sum(x.shape[1] for x in pairs[1:]) > 1_000_000:
                pairs = [_counted(*np.concatenate(pairs, axis=1))]
        a, b, n = _counted(*np.concatenate(pairs, axis=1))
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "n": pa.array(n, pa.int64())})

    return run


def shared_entries(indexed: DataFrame, star: bool) -> DataFrame:
    """Nodes of ``indexed`` (node, content) that share index entries: a, b and n, their number."""
    entries = indexed.agg(F.sum(F.length("content"))).first()[0] or 0
    groups = entries // 6 // ENTRIES_PER_GROUP + 8
    return materialize(
        indexed.where(F.length("content") > 0)
        .select("node", "content")
        .mapInArrow(_scatter(groups, star), "part int, entries binary, nodes binary, near binary")
        .groupBy("part")
        .applyInArrow(_meet(star), "a bigint, b bigint, n bigint")
        .groupBy("a", "b")
        .agg(F.sum("n").alias("n"))
    )


def _histograms(sets: list[np.ndarray]) -> np.ndarray:
    """Shingles of each set in 256 hash ranges, with 255 for all higher counts."""
    return np.stack([np.minimum(255, np.bincount((mix_bits(x, 5) >> U(56)).astype(np.int64), minlength=256)) for x in sets]).astype(np.uint8)


def _possible(percent: int):
    """Keep pairs (a, b) whose histograms leave room for enough common shingles, given the least sizes of both sides."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, 256) for c in ("sketch_a", "sketch_b"))
            low = np.minimum(x, y)
            most = low.sum(axis=1, dtype=np.int64)
            # A full range bounds nothing.
            keep = (low == 255).any(axis=1) | ((100 + percent) * most >= percent * (batch.column("size_a").to_numpy() + batch.column("size_b").to_numpy()))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def possible_pairs(pairs: DataFrame, sides: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) that may reach the threshold by size and histogram; ``sides`` has node, low, high and sketch."""
    for end in ("a", "b"):
        pairs = lookup(pairs, sides.select(F.col("node").alias(end), *(F.col(c).alias(f"{c}_{end}") for c in ("low", "high", "sketch"))), [end])
    fitting = pairs.where(f"100 * high_a >= {percent} * low_b and 100 * high_b >= {percent} * low_a")
    named = fitting.select("a", "b", F.col("low_a").alias("size_a"), F.col("low_b").alias("size_b"), "sketch_a", "sketch_b")
    return materialize(named.mapInArrow(_possible(percent), "a bigint, b bigint"))


def _highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Histograms of the families in this partition: for each range the highest count of any member."""
    families: dict[int, list] = {}
    for batch in batches:
        for family, low, high, sketch in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            counts = np.frombuffer(sketch, np.uint8)
            if family in families:
                held = families[family]
                families[family] = [min(low, held[0]), max(high, held[1]), np.maximum(counts, held[2])]
            else:
                families[family] = [low, high, counts]
            if len(families) >= 100_000:
                yield _family_rows(families)
                families = {}
    if families:
        yield _family_rows(families)


def _family_rows(families: dict[int, list]) -> pa.RecordBatch:
    low, high, counts = zip(*families.values(), strict=True)
    columns = [pa.array(list(families), pa.int64()), pa.array(low, pa.int64()), pa.array(high, pa.int64()), pa.array([c.tobytes() for c in counts], pa.binary())]
    return pa.RecordBatch.from_arrays(columns, names=["node", "low", "high", "sketch"])


def family_histograms(sets: DataFrame) -> DataFrame:
    """One row for each family: least and greatest size, and a histogram that no member exceeds.

    Members are merged within partitions first, so that few rows of a large family meet.
    """
    fields = "node bigint, low bigint, high bigint, sketch binary"
    partial = sets.select("family", "size", F.col("size").alias("high"), "sketch").mapInArrow(_highest, fields)
    return partial.repartition("node").mapInArrow(_highest, fields)


def _tile_links(percent: int):
    """Links among the sets of two tiles, as one link from each set to the smallest one it is connected with here."""

    def run(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        sets = [np.frombuffer(x, U) for x in table.column("content").to_pylist()]
        sizes = np.array([len(x) for x in sets])
        known, which = np.unique(np.concatenate(sets), return_inverse=True)
        row = np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(which, kind="stable")
        row, which = row[order], which[order]
        common = np.zeros((len(sets), len(sets)), np.float32)
        step = 8192
        bounds = np.searchsorted(which, np.arange(0, len(known) + step, step))
        for k, (i, j) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            held = np.zeros((len(sets), step), np.float32)
            held[row[i:j], which[i:j] - k * step] = 1
            common += held @ held.T
        common = common.astype(np.int64)
        linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
        i, j = np.nonzero(np.triu(linked, 1))
        lowest = nodes.copy()
        while len(i) and (lowest[i] != lowest[j]).any():
            low = np.minimum(lowest[i], lowest[j])
            np.minimum.at(lowest, i, low)
            np.minimum.at(lowest, j, low)
        moved = lowest != nodes
        return pa.table({"a": pa.array(nodes[moved], pa.int64()), "b": pa.array(lowest[moved], pa.int64())})

    return run


def _beside_leader(percent: int):
    """Whether each visitor of a family is similar to the family's leader."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column("content"), batch.column("leader"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), U), np.frombuffer(y.as_buffer(), U)
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(both > 0 and 100 * both >= percent * (len(x) + len(y) - both))
            columns = [*(batch.column(c) for c in ("family", "node", "own")), pa.array(linked, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, names=["family", "node", "own", "linked"])

    return run


def family_visits(sets: DataFrame, apart: DataFrame, percent: int) -> DataFrame:
    """Compare families with their leaders: family, node, own and linked (to the leader).

    ``sets`` has node, family and content; the leader of a family is the node that
    names it. Its visitors are its other members (``own``) and the members of smaller
    families that it is paired with in ``apart`` (a, b). So a family that very many
    others are paired with is read once, not once for each of them.
    """
    sizes = sets.groupBy("family").agg(F.count(F.lit(1)).alias("members"))
    pairs = apart
    for end in ("a", "b"):
        pairs = lookup(pairs, sizes.select(F.col("family").alias(end), F.col("members").alias(f"members_{end}")), [end])
    larger = F.col("members_a") >= F.col("members_b")
    hosts = pairs.select(F.when(larger, F.col("a")).otherwise(F.col("b")).alias("host"), F.when(larger, F.col("b")).otherwise(F.col("a")).alias("family"))
    guests = sets.select("family", "node").join(hosts, "family").select(F.col("host").alias("family"), "node", F.lit(False).alias("own"))
    visits = sets.where("node != family").select("family", "node", F.lit(True).alias("own")).union(guests)
    leaders = sets.where("node = family").select("family", F.col("content").alias("leader"))
    both = lookup(lookup(visits, sets.select("node", "content"), ["node"]), leaders, ["family"])
    return materialize(both.mapInArrow(_beside_leader(percent), "family bigint, node bigint, own boolean, linked boolean"))


def family_links(sets: DataFrame, apart: DataFrame, percent: int, tile: int = 256) -> DataFrame:
    """Links (a, b) that connect all that is similar within families and between those paired in ``apart``.

    Visitors that are similar to a family's leader are connected by that alone. Only
    the others are compared with the whole family and with its linked guests, in tiles.
    """
    visits = family_visits(sets, apart, percent)
    crowds = sets.where("node != family").select("family").distinct()
    rest = lookup(visits.where("not linked").select("family", "node"), crowds, ["family"], "left_semi")
    there = visits.where("own or linked").select("family", "node").union(sets.where("node = family").select("family", "node"))
    tiles = lambda rows, name: rows.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / tile).cast("int").alias(name))
    plan = materialize(lookup(tiles(there, "rows"), tiles(rest, "columns"), ["family"]))
    own = lambda n: F.expr(f"cast(pmod(xxhash64(node), {n}) as int)")
    every = lambda n: F.explode(F.expr(f"sequence(0, {n} - 1)"))
    # Each side's tile meets every tile of the other side.
    placed = lookup(there, plan, ["family"]).select("family", "node", own("rows").alias("row"), every("columns").alias("column")).union(
        lookup(rest, plan, ["family"]).select("family", "node", every("rows").alias("row"), own("columns").alias("column"))
    )
    filled = lookup(placed.distinct(), sets.select("node", "content"), ["node"])
    tiled = materialize(filled.groupBy("family", "row", "column").applyInArrow(_tile_links(percent), "a bigint, b bigint"))
    return visits.where("linked").select(F.col("node").alias("a"), F.col("family").alias("b")).union(tiled)


def _set_rows(words: int):
    """(node, family, text) to the set's shingles and its histogram."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in blocks(batch.column("text")):
                shingles, ends = shingle_sets(batch.column("text")[i:j], words)
                sets = [shingles[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("node")[i:j],
                        batch.column("family")[i:j],
                        pa.array([len(x) for x in sets], pa.int64()),
                        pa.array([x.tobytes() for x in sets], pa.binary()),
                        pa.array([x.tobytes() for x in _histograms(sets)], pa.binary()),
                    ],
                    names=["node", "family", "size", "content", "sketch"],
                )

    return run


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(b"".join(batch.column("content").to_pylist()), np.int64))], names=["shingle"])


def shingle_counts(sets: DataFrame, least: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles of ``sets`` (ascending) that ``least`` sets or more hold, and their counts."""
    counts = sets.select("content").mapInArrow(_elements, "shingle bigint").groupBy("shingle").agg(F.count(F.lit(1)).cast("int").alias("n"))
    top = counts.where(F.col("n") >= least).orderBy(F.col("n").desc(), "shingle").limit(RANKED_SHINGLES).toArrow()
    shingles = top.column("shingle").to_numpy().view(U)
    order = np.argsort(shingles)
    return shingles[order], top.column("n").to_numpy()[order]


def _rare_entries(percent: int, frequent: np.ndarray, counts: np.ndarray):
    """(family, content) to the packed rarest shingles of each set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.frombuffer(x.as_buffer(), U) for x in batch.column("content")]
            ends = np.append(0, np.cumsum([len(x) for x in sets])).astype(np.int64)
            values, owners = rarest(np.concatenate([np.zeros(0, U), *sets]), ends, percent, frequent, counts)
            places = np.searchsorted(owners, np.arange(len(sets) + 1))
            parts = [packed(values[a:b]).tobytes() for a, b in zip(places[:-1], places[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("family"), pa.array(parts, pa.binary())], names=["node", "content"])

    return run


def pairs_apart(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different families of ``sets`` (family, content) that may hold similar sets."""
    entries = sets.select("family", "content").mapInArrow(_rare_entries(percent, *shingle_counts(sets)), "node bigint, content binary")
    return shared_entries(materialize(entries), star=False).select("a", "b")


def _shingles(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in blocks(batch.column("text")):
                yield pa.RecordBatch.from_arrays([pa.array(shingle_sets(batch.column("text")[i:j], words)[0].view(np.int64))], names=["shingle"])

    return run


def frequent_shingles(texts: DataFrame, words: int, sample: int = 4000) -> np.ndarray:
    """Shingles in 0.1 % or more of a sample of ``sample`` texts, ascending.

    They decide only which index entries are made and never which documents are
    linked. The sample holds the distinct texts with the lowest hash.
    """
    some = hash_sample(texts.select("text"), text_node(), sample).coalesce(max(1, sample // TEXTS_PER_TASK))
    counts = some.mapInArrow(_shingles(words), "shingle bigint").groupBy("shingle").count().where(F.col("count") >= max(4, sample // 1000))
    return np.sort(counts.select("shingle").toArrow().column(0).to_numpy().view(U))


def text_node() -> Column:
    """The 64-bit hash that stands for a row's text."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def linked_documents(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id, node, n_shingles and component of each row; all texts that links connect share a component.

    Candidates that share a tenth of the smaller one's index entries form families.
    The tenth only decides which way a pair is compared, never whether it is.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_node().alias("node"), F.col("text").cast("string").alias("text")
    )
    frequent = frequent_shingles(texts, words)
    indexed = materialize(texts.mapInArrow(_index(words, percent, frequent), "doc_id bigint, node bigint, n_shingles bigint, content binary"))
    near = shared_entries(indexed, star=True)
    met = materialize(near.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    weights = lookup(indexed.select("node", (F.length("content") / 6).alias("entries")), met, ["node"], "left_semi").distinct()
    for end in ("a", "b"):
        near = lookup(near, weights.select(F.col("node").alias(end), F.col("entries").alias(f"entries_{end}")), [end])
    families = components(near.where("10 * n >= least(entries_a, entries_b)").select("a", "b"))
    labelled = lookup(met, families, ["node"], "left").select("node", F.coalesce("component", "node").alias("family"))
    found = lookup(texts.select("node", "text"), labelled, ["node"]).dropDuplicates(["node"]).select("node", "family", "text")
    found = found.coalesce(met.count() // TEXTS_PER_TASK + 1)
    sets = materialize(
        found.mapInArrow(_set_rows(words), "node bigint, family bigint, size bigint, content binary, sketch binary")
    )

    families_apart = possible_pairs(pairs_apart(sets, percent), materialize(family_histograms(sets)), percent)
    links = family_links(sets.select("node", "family", "content"), families_apart, percent)
    groups_of = components(links)

    return lookup(indexed.select("doc_id", "node", "n_shingles"), groups_of, ["node"], "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents by links between texts whose shingle sets are ``percent`` % similar or more.

    Takes doc_id and text (other columns are ignored) and returns for each row
    doc_id, n_shingles and component_id, the smallest doc_id reachable by links,
    itself included. Null and empty texts, and texts without words, have an empty
    set and link with nothing. Texts are told apart by a 64-bit hash, so copies of
    a text are compared once. Rows that repeat a doc_id are separate documents; a
    null doc_id counts for nothing in component_id, which is null if all are null.
    """
    members = linked_documents(docs, words, percent)
    lead = members.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return lookup(members, lead, ["component"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def without_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of similar ones, and all its columns.

    The one with the smallest doc_id stays; a null doc_id comes last. Rows that repeat a
    doc_id are separate documents, so where several have the smallest one, one of them stays.
    """
    members = linked_documents(docs, words, percent).where("n_shingles > 0")
    texts = materialize(members.groupBy("component", "doc_id", "node").agg(F.count(F.lit(1)).alias("n")))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "node", "n")).alias("keep")
    groups = texts.groupBy("component").agg(first, F.sum("n").alias("size")).where("size > 1")
    others = lookup(texts, groups, ["component"]).where("not (doc_id <=> keep.doc_id and node = keep.node)")
    named = lambda table, doc_id, node: table.select(F.col(doc_id).alias("id"), F.col(node).alias("content"))
    repeated = named(groups.where("keep.n > 1"), "keep.doc_id", "keep.node")
    return left_out(docs, text_node(), named(others, "doc_id", "node"), repeated)
