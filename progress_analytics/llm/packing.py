"""Packs documents into training sequences by vector best-fit.

A sequence has room for tokens, for documents and for attention cost (the sum
of squared piece lengths, since each piece attends to itself only).  Longest
pieces go first; each goes to the open sequence that it fits best in under all
three limits, and opens a new one only where it fits in none.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from progress_analytics.llm.batches import with_computed
from progress_analytics.llm.tokenizing import word_encoder
from progress_analytics.plans.checkpoints import write_through

#: Pieces packed together by one task; the loss is less than a sequence or so for each such group.
GROUP_PIECES = 20_000

PIECES = T.StructType(
    [
        T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType()),
    ]
)


@dataclass(frozen=True)
class Capacity:
    """Limits of a sequence, and how much each counts when the best fit is chosen.

    The default lets the token limit decide: as many documents and as much
    attention cost as a sequence of that many tokens can have.
    """

    tokens: int = 1024
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    choose: str = "norm"

    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], np.float64)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; ``lengths`` come in falling order.

    ``choose="norm"`` takes the sequence whose weighted room left over is the
    smallest vector.  ``"dot"`` takes the one whose room has the greatest
    weighted dot product with the piece's needs, which evens sequences out.
    """
    limits, weights = capacity.limits(), np.array(capacity.weights)
    needs = np.stack([lengths, np.ones(len(lengths)), lengths.astype(np.float64) ** 2], axis=1)
    if len(lengths) and (needs.max(axis=0) > limits).any():
        raise ValueError("a piece exceeds the capacity of an empty sequence")
    room = np.empty((len(lengths), 3))
    number = np.empty(len(lengths), np.int64)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    smallest = np.minimum.accumulate(lengths[::-1])[::-1] if len(lengths) else lengths
    n_open = made = 0
    for i, need in enumerate(needs):
        fits = np.flatnonzero((room[:n_open] >= need).all(axis=1))
        if len(fits):
            left = room[fits] / limits
            if capacity.choose == "dot":
                at = fits[np.argmax(left @ (weights * need / limits))]
            else:
                at = fits[np.argmin(((left - need / limits) ** 2) @ weights)]
        else:
            at, n_open = n_open, n_open + 1
            room[at], number[at] = limits, made
            made += 1
        sequence[i], offset[i] = number[at], capacity.tokens - room[at, 0]
        room[at] -= need
        if i % 256 == 255:  # sequences that nothing fits in any more
            live = np.flatnonzero(room[:n_open, 0] >= smallest[i])
            room[: len(live)], number[: len(live)], n_open = room[live], number[live], len(live)
    return sequence, offset


def cut_into_pieces(
    docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", size: int = 1024, end: int = 2
) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): documents as pieces of at most ``size`` tokens.

    A document is its text's ids and the end id.  Only longer ones are cut; the
    first piece takes what is left over, all others are full.  A null text is
    empty and gives a piece with the end id alone.
    """
    schema = T.StructType([T.StructField("pieces", T.ArrayType(PIECES))])
    tail = np.array([end], "<u4").tobytes()

    def cut(texts: list[str | None]) -> dict[str, list]:
        rows = []
        for ids in word_encoder(tokenizer).ids([t or "" for t in texts]):
            ids += tail
            n = len(ids) // 4
            ends = range((n - 1) % size + 1, n + 1, size)
            begins = [0, *ends][:-1]
            rows.append(
                [(k, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for k, (a, b) in enumerate(zip(begins, ends, strict=True))]
            )
        return {"pieces": rows}

    cut_docs = with_computed(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), ["text"], schema, cut, ["doc_id"])
    return cut_docs.select("doc_id", F.inline("pieces"))


def pack(pieces: DataFrame, capacity: Capacity | None = None) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the piece's place in its sequence.

    Pieces are dealt at random but repeatably to groups of about 20,000, and
    each group is packed on its own.  Sequences have no gaps between pieces.
    """
    capacity = capacity or Capacity()
    pieces = write_through(pieces)
    groups = max(1, round(pieces.count() / GROUP_PIECES))

    def pack_group(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], kind="stable")
        sequence, offset = best_fit(rows["length"].to_numpy(), capacity)
        return rows.drop(columns="packed_with").assign(sequence_id=(key[0] << 32) + sequence, offset=offset)

    schema = T.StructType(
        [*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    )
    dealt = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups))
    return pieces.withColumn("packed_with", dealt).groupBy("packed_with").applyInPandas(pack_group, schema)
