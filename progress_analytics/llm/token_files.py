"""Token ids in binary shards with Elias-Fano encoded document boundaries.

A shard holds the ids of consecutive documents in one array.  Where documents
begin is a rising sequence of numbers: their low bits are stored as they are,
their high bits as gaps in a bit string, about two bits and the low ones for
each document.  Places of every 256th set bit let a reader find the k-th
boundary without decoding those before it.

Spark writes the shards as Parquet rows of binary columns, so a repeated or
lost task leaves no half-written files, on any store that Spark writes to.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from progress_analytics.llm.tokenizing import word_encoder

SHARD_IDS = 4_000_000
SAMPLE = 256
SHARD_SCHEMA = (
    "part int, shard int, n_docs long, n_ids long, id_bytes int, doc_ids array<long>,"
    " ids binary, low_bits int, low binary, high binary, samples binary"
)


@dataclass(frozen=True)
class EliasFano:
    """A rising sequence of ``n`` numbers."""

    n: int
    low_bits: int
    low: bytes
    high: bytes
    samples: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        n, top = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (top // max(n, 1)).bit_length() - 1)
        lows = (values[:, None] >> np.arange(low_bits)) & 1
        places = (values >> low_bits) + np.arange(n)
        high = np.zeros(int(places[-1]) + 1 if n else 0, np.uint8)
        high[places] = 1
        pack = lambda bits: np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes()
        return cls(n, low_bits, pack(lows), pack(high), places[::SAMPLE].astype("<u4").tobytes())

    def __getitem__(self, k: int) -> int:
        """The k-th number, from the sampled set bit before it."""
        if not 0 <= k < self.n:
            raise IndexError(k)
        at = int(np.frombuffer(self.samples, "<u4")[k // SAMPLE])
        rest = k % SAMPLE
        data, byte = self.high, at // 8
        word = data[byte] >> (at % 8) << (at % 8)
        while (found := word.bit_count()) <= rest:
            rest -= found
            byte += 1
            word = data[byte]
        for _ in range(rest):
            word &= word - 1
        place = 8 * byte + (word & -word).bit_length() - 1
        first = k * self.low_bits
        piece = int.from_bytes(self.low[first // 8 : (first + self.low_bits + 7) // 8], "little")
        return ((place - k) << self.low_bits) | ((piece >> (first % 8)) & ((1 << self.low_bits) - 1))

    def all(self) -> np.ndarray:
        """All numbers at once."""
        bits = lambda data, count: np.unpackbits(np.frombuffer(data, np.uint8), bitorder="little", count=count)
        places = np.flatnonzero(bits(self.high, None))
        lows = bits(self.low, self.n * self.low_bits).reshape(self.n, self.low_bits).astype(np.int64)
        return ((places - np.arange(self.n)) << self.low_bits) | (lows << np.arange(self.low_bits)).sum(axis=1)


def _in_id_ranges(docs: DataFrame, partitions: int) -> DataFrame:
    """``docs`` dealt out by ranges of ``doc_id``, whose bounds come from a scan of the ids alone."""
    shares = [i / partitions for i in range(1, partitions)]
    found = docs.agg(F.percentile_approx("doc_id", shares, 100 * partitions)).first()[0] if shares else None
    bounds = F.array(*map(F.lit, found or [])).cast("array<long>")
    place = F.size(F.filter(bounds, lambda bound: bound < F.col("doc_id")))
    return docs.repartitionById(partitions, F.when(F.col("doc_id").isNull(), 0).otherwise(place))


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    doc_id: str = "doc_id",
    text: str = "text",
    end: int = 2,
    partitions: int | None = None,
) -> None:
    """Encodes every text, appends ``end``, and writes shards to ``path`` in rising order of id.

    A null text is empty and leaves the end id alone.  Rows with a null id come
    first; rows with equal ids stand together, ordered by text.  Ids take two
    bytes each if the vocabulary allows it.  ``path`` must not exist yet.
    """
    tail = np.array([end], "<u4").tobytes()

    def shard(part: int, number: int, names: list, parts: list[bytes], width: int) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(parts), "<u4").astype(f"<u{width}")
        bounds = EliasFano.encode(np.cumsum([0, *(len(p) // 4 for p in parts)]))
        row = (part, number, len(names), len(ids), width, names, ids.tobytes())
        row += (bounds.low_bits, bounds.low, bounds.high, bounds.samples)
        kinds = (pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.binary())
        kinds += (pa.int32(), pa.binary(), pa.binary(), pa.binary())
        return pa.RecordBatch.from_arrays(
            [pa.array([value], kind) for value, kind in zip(row, kinds, strict=True)],
            [field.split()[0] for field in SHARD_SCHEMA.split(", ")],
        )

    def encode(batches):
        encoder = word_encoder(tokenizer)
        width = 2 if max(encoder.tokenizer.get_vocab_size(), end + 1) <= 1 << 16 else 4
        part, number = TaskContext.get().partitionId(), 0
        names, parts, held = [], [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                names += rows.column(0).to_pylist()
                new = [ids + tail for ids in encoder.ids([t or "" for t in rows.column(1).to_pylist()])]
                parts += new
                held += sum(map(len, new)) // 4
                if held >= SHARD_IDS:
                    yield shard(part, number, names, parts, width)
                    names, parts, held, number = [], [], 0, number + 1
        if names:
            yield shard(part, number, names, parts, width)

    chosen = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    _in_id_ranges(chosen, partitions or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))).sortWithinPartitions("doc_id", "text").mapInArrow(encode, SHARD_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, read from the shards.

    ``start`` counts the ids of all documents before this one.  Shards are
    decoded where they are read; only a few numbers per document move.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)

    def decode(batches):
        for batch in batches:
            for row in batch.to_pylist():
                bounds = EliasFano(row["n_docs"] + 1, row["low_bits"], row["low"], row["high"], row["samples"]).all()
                ids = memoryview(np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype("<u4")).cast("B")
                sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                n = row["n_docs"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["part"]] * n, pa.int32()),
                        pa.array([row["shard"]] * n, pa.int32()),
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(bounds[:-1]),
                        pa.array(np.diff(bounds)),
                        pa.array(sums, pa.int64()),
                    ],
                    ["part", "shard", "doc_id", "place", "n_tokens", "ids_crc32"],
                )

    found = shards.mapInArrow(
        decode, "part int, shard int, doc_id long, place long, n_tokens long, ids_crc32 long"
    )
    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    begins = shards.select("part", "shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("begin"))
    return found.join(begins, ["part", "shard"]).select(
        "doc_id", (F.col("begin") + F.col("place")).alias("start"), "n_tokens", "ids_crc32"
    )
