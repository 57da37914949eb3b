"""Near-duplicate documents by SimHash fingerprints, compared bit-sliced.

Fingerprints that differ in at most ``max_bits`` bits agree in at least three of six bit
blocks (for three bits), so each distinct fingerprint is keyed once by every choice of three
blocks. Fingerprints under one key are compared with their bits stored vertically: one
integer holds bit k of all of them, an XOR with its shifted self gives the mismatches of
all pairs at that distance, and carry-save counters add them up plane by plane until every
pair is over the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.llm.components import connected_components
from shipshape.llm.staging import read_corpus, staged

BITS = 64
# Fingerprints under one key that one task compares at once; more are split into pairs of chunks.
CHUNK = 2048


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text's word shingles as a signed 64-bit integer; zero without words.

    A-Z are lower-cased and words are split at ASCII white space. A bit is set if it is set in
    over half of the shingles' XXH64 values (seed 42), repeats included.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    starts, ends = starts[: len(words) - last].tolist(), ends[last:].tolist()
    ones = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), 1 << 16):  # bounds memory for very long texts
        part = slice(at, at + (1 << 16))
        hashes = np.fromiter((digest(joined[s:e], 42) for s, e in zip(starts[part], ends[part])), np.uint64, -1)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(starts), bitorder="little").view(np.int64)[0])


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of_texts(text)


def block_keys(fp: Column, max_bits: int) -> Column:
    """An array of (table, key): fingerprints within ``max_bits`` bits share at least one entry.

    The bits fall into ``max_bits + 3`` blocks; differing bits touch at most ``max_bits`` of
    them, so one choice of three blocks agrees.
    """
    blocks = np.array_split(np.arange(BITS), max_bits + 3)
    masks = [sum(1 << int(b) for i in chosen for b in blocks[i]) for chosen in combinations(range(len(blocks)), 3)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    return F.array(*(F.struct(F.lit(i).alias("table"), fp.bitwiseAND(F.lit(m)).alias("key"))
                     for i, m in enumerate(signed)))


def pairs_by_distance(groups: np.ndarray, fps: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, int]]:
    """Positions i, with a shift s, where fps[i] and fps[i + s] share a group and differ in few bits.

    ``groups`` must be sorted. Work goes on as long as a group reaches over the shift.
    """
    n = len(fps)
    longest = int(np.bincount(np.unique(groups, return_inverse=True)[1]).max()) if n else 0
    whole = [int.from_bytes(np.packbits((fps >> np.uint64(k)) & np.uint64(1), bitorder="little").tobytes(), "little")
             for k in range(BITS)]
    for shift in range(1, longest):
        same = np.packbits(groups[:-shift] == groups[shift:], bitorder="little").tobytes()
        alive = int.from_bytes(same, "little")
        counters = [0] * max_bits.bit_length()
        # The counters start so that they overflow on the first mismatch beyond the radius.
        start = (1 << len(counters)) - 1 - max_bits
        counters = [alive if start >> i & 1 else 0 for i in range(len(counters))]
        for plane in whole:
            carry = (plane ^ (plane >> shift)) & alive
            for i, value in enumerate(counters):
                counters[i], carry = value ^ carry, value & carry
            alive &= ~carry
            if not alive:
                break
        if alive:
            raw = np.frombuffer(alive.to_bytes((n + 7) // 8, "little"), np.uint8)
            yield np.flatnonzero(np.unpackbits(raw, bitorder="little")), shift


def links_within(groups: np.ndarray, fps: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same fingerprints as all close pairs do, at most one for each fingerprint."""
    root = np.arange(len(fps))
    for at, shift in pairs_by_distance(groups, fps, max_bits):
        for a, b in zip(at.tolist(), (at + shift).tolist()):
            if root[a] != root[b]:
                a, b = int(root[a]), int(root[b])
                while root[a] != a:
                    a = int(root[a])
                while root[b] != b:
                    b = int(root[b])
                root[max(a, b)] = min(a, b)
        while (root[root] != root).any():
            root = root[root]
    linked = np.flatnonzero(root != np.arange(len(fps)))
    return fps[linked].view(np.int64), fps[root[linked]].view(np.int64)


def gathered(frames: Iterator[pd.DataFrame], least: int = 4 * CHUNK) -> Iterator[pd.DataFrame]:
    """The same rows in frames of at least ``least`` rows, but for the last; none is empty."""
    held, n = [], 0
    for frame in frames:
        held.append(frame)
        n += len(frame)
        if n >= least:
            yield pd.concat(held, ignore_index=True)
            held, n = [], 0
    if n:
        yield pd.concat(held, ignore_index=True)


def compare_cells(frames: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Links of every cell in a partition sorted by (table, key, low, high), some cells at a time."""
    names, rest = ["table", "key", "low", "high"], None
    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        groups = rows.groupby(names, sort=False).ngroup().to_numpy()
        sizes = np.bincount(groups)[groups]
        found = []
        for power in range(1, int(sizes.max()).bit_length() + 1):  # groups of like size share their shifts
            chosen = (sizes >= 1 << power) & (sizes < 2 << power)
            if chosen.any():
                found.append(links_within(groups[chosen], rows["fp"].to_numpy()[chosen].view(np.uint64), max_bits))
        ends = [np.concatenate(x) if x else np.array([], np.int64) for x in (list(zip(*found)) or [[], []])]
        return pd.DataFrame({"a": ends[0], "b": ends[1]})

    for rows in gathered(frames):
        rows = rows if rest is None else pd.concat([rest, rows], ignore_index=True)
        open_cell = (rows[names] == rows[names].iloc[-1]).all(axis=1).to_numpy()
        rest = rows[open_cell]
        if not open_cell.all():
            yield linked(rows[~open_cell])
    if rest is not None and len(rest):
        yield linked(rest)


def fingerprint_links(distinct: DataFrame, max_bits: int = 3, chunk: int = CHUNK) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints ``fp`` within ``max_bits`` bits.

    Keys held by one fingerprint are dropped at once. The fingerprints under a very common
    key are dealt over chunks, and every pair of chunks is compared in a cell of its own, so no
    task gets more than about two chunks of one key and no link is lost.
    """
    keyed = distinct.select("fp", F.inline(block_keys(F.col("fp"), max_bits)))
    shared = (keyed.groupBy("table", "key").agg(F.count("*").alias("n")).where("n > 1")
              .select("table", "key", F.ceil(F.col("n") / chunk).cast("int").alias("chunks")))
    own = F.pmod(F.xxhash64("fp"), F.col("chunks")).cast("int")
    cells = (keyed.join(shared, ["table", "key"]).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
             .select("table", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fp"))
    return (cells.repartition("table", "key", "low", "high").sortWithinPartitions("table", "key", "low", "high", "fp")
            .mapInPandas(lambda frames: compare_cells(frames, max_bits), "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Every document's fingerprint and near-duplicate group.

    Returns one row (doc_id, fp, component_id) for each row of ``docs``. Documents whose
    fingerprints differ in at most ``max_bits`` bits are linked, and component_id is the smallest
    doc_id that links reach. Null and wordless texts have fingerprint zero and are linked like any
    other; rows without an id take part and get the group's smallest known id, or null if it has
    none. Repeated rows and ids keep their rows; other columns are ignored.
    """
    marked = staged(docs.select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("fp")))
    distinct = staged(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(fingerprint_links(distinct, max_bits))
    named = distinct.join(groups, distinct["fp"] == groups["node"], "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_fp = named.join(smallest, "component").select("fp", "component_id")
    return marked.join(by_fp, "fp").select("doc_id", "fp", "component_id")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document in ``folder``, with hexadecimal fingerprints."""
    found = near_duplicates(read_corpus(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
