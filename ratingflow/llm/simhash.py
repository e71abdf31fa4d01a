"""Near-duplicate documents by 64-bit SimHash fingerprints.

Two fingerprints that differ in at most three bits differ in at most one bit in
one of their two halves. So each half is indexed 32 times, each time with another
bit left out: halves that differ in one bit are equal in the variant without that
bit. Variants are shuffled and sorted, equal ones are compared, and links within
the allowed distance remain.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.common import keep_batches_small, row_key, stage
from ratingflow.llm.components import connected_components

SEED = 42
# More variants than this with one key are told apart by more bits before they
# are compared.
MAX_RUN = 2048
_BYTE_OFFSETS = np.arange(8) * 256
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def simhash(text: bytes | None, shingle_words: int = 3) -> int:
    """Unsigned fingerprint of a UTF-8 text.

    Words are runs of anything but ASCII white space, A-Z lower-cased. Shingles are
    hashed with XXH64, repeats included; a bit is set if over half the hashes have
    it. A shorter text is one shingle; a text without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    digest = xxhash.xxh64_digest
    if len(words) <= shingle_words:
        hashes = digest(joined, SEED)
    else:
        ends = list(accumulate([len(word) + 1 for word in words]))
        hashes = b"".join([
            digest(joined[start:end - 1], SEED)
            for start, end in zip([0, *ends], ends[shingle_words - 1:])
        ])
    table = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    counts = np.bincount((table + _BYTE_OFFSETS).ravel(), minlength=2048).reshape(8, 256)
    return int.from_bytes(np.packbits((counts @ _BITS_OF_BYTE).ravel() * 2 > len(table)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``docs`` with each text's SimHash as a (signed) long column ``fingerprint``."""
    keep_batches_small(docs.sparkSession)

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        values = np.fromiter((simhash(text, shingle_words) for text in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    return docs.withColumn("fingerprint", fingerprint(F.col("text").cast("binary")))


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs (``a``, ``b``) of distinct ``fingerprint`` values that differ in at
    most ``max_bits`` (up to 3) bits.

    Keys that very many fingerprints share are refined: the same variants of the
    remaining half, then of its remaining quarter, are added to the key. As
    fingerprints are distinct, at most 2,048 can agree in all those bits, so no
    group of comparisons grows without bound and none is left out.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be between 0 and 3")
    rows = fingerprints.select("fingerprint").distinct().select(
        "fingerprint", F.lit(-1).cast("long").alias("free"), F.lit(0).cast("long").alias("key"))
    links = None
    for width in (32, 16, 8):
        found = stage(
            _variants(rows, width).repartition("key").sortWithinPartitions("key")
            .mapInArrow(lambda batches, last=width == 8: _compare(batches, max_bits, last), "a long, b long, free long, key long"),
            "fingerprint-links")
        pairs = found.where(F.col("b").isNotNull()).select("a", "b")
        links = pairs if links is None else links.union(pairs)
        rows = found.where(F.col("b").isNull()).select(F.col("a").alias("fingerprint"), "free", "key")
        if rows.isEmpty():
            break
    return links.distinct()


def _variants(rows: DataFrame, width: int) -> DataFrame:
    """One row per fingerprint and bit left out of the bits that its key doesn't
    fix yet (``free``, a mask of 2 * ``width`` bits in a row).

    The free bits are cut into two segments of ``width``. The new key has the old
    key, the bit's position, and the segment without that bit; the other segment
    stays free.
    """
    lowest = F.when(F.col("free") == -1, 0).otherwise(F.length(F.regexp_extract(F.bin("free"), "0*$", 0)))
    start = F.col("low") + F.when(F.col("bit") >= width, width).otherwise(0)
    other = F.col("low") + F.when(F.col("bit") >= width, 0).otherwise(width)
    ones = (1 << width) - 1
    segment = F.call_function("shiftright", F.col("fingerprint"), F.col("start")).bitwiseAND(F.lit(ones).cast("long"))
    one = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("bit") % width).cast("int"))
    free = F.call_function("shiftleft", F.lit(ones).cast("long"), F.col("other"))
    masked = segment.bitwiseAND(F.bitwise_not(one))
    step = F.col("bit").cast("long") * (1 << width) + masked
    key = step if width == 32 else F.xxhash64("key", step)
    return (
        rows.select("*", lowest.cast("int").alias("low"), F.explode(F.sequence(F.lit(0), F.lit(2 * width - 1))).alias("bit"))
        .select("fingerprint", "bit", "key", start.cast("int").alias("start"), other.cast("int").alias("other"))
        .select("fingerprint", free.alias("free"), key.alias("key"))
    )


def _compare(batches: Iterator[pa.RecordBatch], max_bits: int, last: bool) -> Iterator[pa.RecordBatch]:
    """Links within each run of equal keys of a sorted partition.

    Longer runs than MAX_RUN are handed on unpaired (``b`` null) to be refined, each
    as a whole, also where it spans batches. Only the current run is held.
    """
    held = [np.empty(0, np.int64)] * 3
    spilling = []  # the last key handed on, whose run may go on
    for batch in batches:
        rows = [np.concatenate([old, batch[name].to_numpy()]) for old, name in zip(held, ("fingerprint", "free", "key"))]
        keys = rows[2]
        if not len(keys):
            continue
        cut = int(np.searchsorted(keys, keys[-1]))  # the last run may go on
        if len(keys) - cut > MAX_RUN and not last:
            spilling.append(keys[-1])
            cut = len(keys)
        held = [x[cut:] for x in rows]
        yield from _links([x[:cut] for x in rows], max_bits, last, spilling)
        spilling = spilling[-1:]
    yield from _links(held, max_bits, last, spilling)


def _links(rows: list[np.ndarray], max_bits: int, last: bool, spilling: list[int]) -> Iterator[pa.RecordBatch]:
    prints, free, keys = rows
    if not len(keys):
        return
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    if not last:
        long = np.repeat(sizes > MAX_RUN, sizes) | np.isin(keys, spilling)
        if long.any():
            yield _table(prints[long], None, free[long], keys[long])
            prints, keys = prints[~long], keys[~long]
    unsigned = prints.view(np.uint64)
    at, shift = np.arange(len(keys)), 1
    while len(at := at[at + shift < len(keys)]) and len(at := at[keys[at] == keys[at + shift]]):
        near = np.bitwise_count(unsigned[at] ^ unsigned[at + shift]) <= max_bits
        if near.any():
            pairs = np.unique(np.sort(np.c_[prints[at[near]], prints[at[near] + shift]], axis=1), axis=0)
            pairs = pairs[pairs[:, 0] < pairs[:, 1]]
            yield _table(pairs[:, 0], pairs[:, 1], None, None)
        shift += 1


def _table(*columns: np.ndarray | None) -> pa.RecordBatch:
    n = len(columns[0])
    arrays = [pa.nulls(n, pa.int64()) if x is None else pa.array(np.ascontiguousarray(x)) for x in columns]
    return pa.RecordBatch.from_arrays(arrays, names=["a", "b", "free", "key"])


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Every document's fingerprint and group, one row per row of ``docs``.

    Documents are linked where their fingerprints differ in at most ``max_bits``
    bits; a group is all that links reach. Returns ``doc_id``, ``row`` (see
    :func:`~ratingflow.llm.common.row_key`), ``fingerprint`` (long),
    ``component_id`` (the group's least doc_id) and ``kept`` (the row key of the
    group's one document to keep: least doc_id, rows without id last). Null and
    empty texts have fingerprint 0 and link like others.
    """
    keyed = docs.select("doc_id", "text", row_key(F.col("doc_id"), F.col("text")).alias("row"))
    prints = stage(with_fingerprints(keyed, shingle_words).drop("text"), "fingerprints")
    groups = connected_components(fingerprint_links(prints, max_bits)).withColumnRenamed("node", "fingerprint")
    first = prints.groupBy("fingerprint").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first"))
    labelled = stage(
        first.join(groups, "fingerprint", "left")
        .withColumn("component", F.coalesce("component", "fingerprint")), "fingerprint-groups")
    least = labelled.groupBy("component").agg(F.min("first").alias("least"))
    members = labelled.select("fingerprint", "component").join(least, "component")
    return prints.join(members, "fingerprint").select(
        "doc_id", "row", "fingerprint",
        F.col("least.doc_id").alias("component_id"), F.col("least.row").alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One document of each group of near duplicates, with all columns of ``docs``.

    The document with the least doc_id stays; of rows that repeat it in id and text
    one stays.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    kept = groups.where(F.col("row") == F.col("kept")).select(F.col("row").alias("__row")).distinct()
    keyed = docs.withColumn("__row", row_key(F.col("doc_id"), F.col("text")))
    return keyed.join(kept, "__row", "left_semi").dropDuplicates(["__row"]).drop("__row")
