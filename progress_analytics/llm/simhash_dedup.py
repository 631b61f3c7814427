"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in at most three of 64 bits are linked.  Cut into two
halves, such a pair has a half that differs in at most one bit.  So each half
is indexed as it is and once per bit with that bit blanked out: every linked
pair meets in a bucket of equal keys, and is verified there on all 64 bits.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from progress_analytics.llm.batches import free_name, with_computed
from progress_analytics.llm.components import connected_components
from progress_analytics.plans.checkpoints import write_through

HASH = partial(xxhash.xxh64_intdigest, seed=42)
#: Members of a bucket that are compared in one go.
BLOCK = 1024


def fingerprint(text: str | None, width: int = 3) -> int:
    """64-bit SimHash over shingles of ``width`` words; 0 for a text without words.

    ASCII letters are lower-cased and words end at ASCII white space.  Repeated
    shingles count each time; a bit is set if more than half the hashes have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < width:
        return HASH(b" ".join(words))
    hashes = np.fromiter(
        map(HASH, map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))),
        np.uint64,
        len(words) - width + 1,
    )
    total = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        total += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * total > len(hashes), bitorder="little")
    return int(bits.view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, text: str = "text", width: int = 3, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns (all by default) and ``simhash``, the fingerprint as a signed long."""

    def compute(texts: list[str | None]) -> dict[str, list]:
        prints = np.fromiter((fingerprint(t, width) for t in texts), np.uint64, len(texts))
        return {"simhash": prints.view(np.int64)}

    return with_computed(docs, [text], T.StructType([T.StructField("simhash", T.LongType())]), compute, keep)


def _index_keys(value: str) -> F.Column:
    """Keys of one fingerprint: each half whole, and each half once per blanked-out bit.

    A key carries the half, the blanked bit (32: none) and the half's other
    bits; ``side`` is the value of the blanked bit.
    """
    return F.expr(
        f"""flatten(transform(array(0, 32), at -> transform(sequence(0, 32), bit ->
            named_struct(
                'key', shiftleft(cast(at * 2 + bit as bigint), 32)
                    | (shiftrightunsigned({value}, at) & 4294967295L & ~shiftleft(1L, bit)),
                'side', if(bit = 32, 2, cast(shiftrightunsigned({value}, at + bit) & 1 as int))))))"""
    )


def _link_members(max_bits: int):
    """Arrow function: links within each run of equal (key, block) rows, at most one per member.

    Rows come sorted by key and block.  Members at most ``max_bits`` apart are
    joined; what is returned points every member to the smallest member that it
    reaches inside its run, so a dense bucket gives no more rows than it has.
    """

    def reach(run: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first, second, gap = [], [], 1
        here = np.flatnonzero(run[1:] == run[:-1])
        while len(here):
            near = here[np.bitwise_count((values[here] ^ values[here + gap]).view(np.uint64)) <= max_bits]
            first.append(near)
            second.append(near + gap)
            gap += 1
            here = here[here + gap < len(run)]
            here = here[run[here] == run[here + gap]]
        a, b = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (first, second))
        low = np.arange(len(run))
        while len(a):
            smaller = np.minimum(low[a], low[b])
            if (low[a] == smaller).all() and (low[b] == smaller).all():
                break
            np.minimum.at(low, a, smaller)
            np.minimum.at(low, b, smaller)
            low = low[low]
        moved = np.flatnonzero(low != np.arange(len(run)))
        return values[moved], values[low[moved]]

    def link(batches):
        run_rest, value_rest = np.zeros((0, 2), np.int64), np.zeros(0, np.int64)
        for batch in batches:
            key, block, value = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            both = np.concatenate([run_rest, np.stack([key, block], axis=1)])
            values = np.concatenate([value_rest, value])
            if not len(both):
                continue
            run = np.cumsum(np.r_[False, (both[1:] != both[:-1]).any(axis=1)])
            cut = int(np.searchsorted(run, run[-1]))  # the last run may go on in the next batch
            run_rest, value_rest = both[cut:], values[cut:]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in reach(run[:cut], values[:cut])], ["a", "b"])
        if len(value_rest):
            found = reach(np.zeros(len(value_rest), np.int64), value_rest)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["a", "b"])

    return link


def similar_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) that connect all of ``prints.simhash`` at most ``max_bits`` (3 or less) apart.

    Chains of the returned links connect exactly the fingerprints that chains
    of close pairs connect; a bucket's close pairs are not all written out.  A
    bucket with many members is cut into blocks, and every two blocks are
    compared by a task of their own.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves with one blanked bit find differences of up to 3 bits")
    bucket = Window.partitionBy("key")
    members = (
        prints.select("simhash")
        .distinct()
        .select("simhash", F.inline(_index_keys("simhash")))
        .withColumns(
            {"n": F.count("*").over(bucket), "low": F.min("side").over(bucket), "high": F.max("side").over(bucket)}
        )
        # Members that agree in a blanked bit meet in the bucket of the whole half.
        .where((F.col("n") > 1) & ((F.col("side") == 2) | (F.col("low") != F.col("high"))))
    )
    blocks = F.ceil(F.col("n") / BLOCK)
    own = F.pmod(F.xxhash64("simhash"), blocks)
    pairs = F.transform(
        F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: F.least(own, other) * blocks + F.greatest(own, other)
    )
    return (
        members.select("key", F.explode(pairs).alias("block"), "simhash")
        .repartition("key", "block")
        .sortWithinPartitions("key", "block")
        .mapInArrow(_link_members(max_bits), "a long, b long")
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 3, max_bits: int = 3
) -> DataFrame:
    """(doc_id, text_hash, simhash, component, component_id) for every document, one row per input row.

    ``component_id`` is the smallest document id reachable over links of at
    most ``max_bits`` differing bits, the document itself included; ``component``
    names the group, also where two groups hold the same id.  Equal texts
    share a fingerprint and are compared once.  Texts without words, null ones
    included, have fingerprint 0 and are linked like any other.
    """
    prints = write_through(
        with_fingerprints(
            docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text")),
            width=width,
            keep=["doc_id", "text_hash"],
        )
    )
    parts = connected_components(similar_fingerprints(prints, max_bits))
    firsts = prints.groupBy("simhash").agg(F.min("doc_id").alias("first_id"))
    placed = firsts.join(parts, firsts["simhash"] == parts["node"], "left").select(
        "simhash", "first_id", F.coalesce("component", "simhash").alias("component")
    )
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    lookup = placed.join(smallest, "component").select("simhash", "component", "component_id")
    return prints.join(lookup, "simhash").select("doc_id", "text_hash", "simhash", "component", "component_id")


def keep_first_of_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, the one with the smallest id.

    Rows with a null id are kept.  Rows that share an id but not a text are
    documents of their own; of rows equal in both one stays.
    """
    key = ["doc_id", "text_hash"]
    groups = write_through(near_duplicates(docs, doc_id, text).where("doc_id is not null"))
    first = groups.groupBy("component").agg(F.min(F.struct(*key)).alias("first")).select("first.*")
    extra = groups.select(*key).distinct().join(first, key, "left_anti")

    def named(rows: DataFrame) -> tuple[DataFrame, F.Column]:
        names = [free_name(name, docs.columns) for name in key]
        return rows.toDF(*names), (F.col(doc_id) == F.col(names[0])) & (F.xxhash64(text) == F.col(names[1]))

    kept = docs.join(*named(extra), "left_anti")
    repeated = write_through(groups.groupBy(*key).count().where("count > 1").select(*key).join(first, key, "left_semi"))
    if repeated.isEmpty():
        return kept
    once = kept.join(*named(repeated), "left_semi").dropDuplicates([doc_id, text])
    return kept.join(*named(repeated), "left_anti").unionByName(once)
