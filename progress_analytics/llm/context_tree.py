"""Scores texts with a byte model learned by context-tree weighting.

A byte is predicted bit by bit, high bit first, each of the 255 possible bit
places having a tree of its own over the preceding bytes.  Each node holds how
often a 0 and a 1 followed its context, which gives a Krichevsky-Trofimov
estimate.  Weighting mixes the estimates of all depths: a node believes itself
or its deeper contexts according to how well each explains the training text.

The model is a table of six-byte grams (five bytes of context and the next
one) that grows with the corpus.  Texts are scored where they are: a table of
fixed size with the most frequent grams and words goes to every task, and what
it lacks is looked up in the whole table by a join.
"""

from __future__ import annotations

from collections import Counter
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from progress_analytics.plans.checkpoints import write_through

DEPTH = 5
SLICE_BYTES = 2_000_000
#: Places in the tables of frequent grams and words; each holds the most
#: frequent one that falls there.  A prime number spreads grams evenly.
GRAM_PLACES = 2_097_143
WORD_PLACES = 262_144
#: A task hands on its counts when it holds this many words or grams.
HELD_WORDS, HELD_GRAMS = 300_000, 1_500_000
#: Never part of UTF-8; fills the context before a text and marks its end.
EDGE = b"\xff"
#: Stands for the end of a text among its words.
END = b""
SCORED = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("held_out", T.BooleanType()),
        T.StructField("n_tokens", T.LongType()),
        T.StructField("n_known", T.LongType()),
        T.StructField("word_logs", T.DoubleType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("rare_grams", T.ArrayType(T.LongType())),
        T.StructField("rare_words", T.ArrayType(T.BinaryType())),
    ]
)


def words_of(text: bytes) -> list[bytes]:
    return [*text.split(), END]


def slices(texts: list[str | None]):
    """Lower-cased texts as bytes, in groups of about ``SLICE_BYTES``."""
    part, size = [], 0
    for text in texts:
        part.append((text or "").encode().lower())
        size += len(part[-1])
        if size >= SLICE_BYTES:
            yield part
            part, size = [], 0
    if part:
        yield part


def gram_codes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Six-byte grams of texts as numbers, and bounds: text i has ``codes[bounds[2i]:bounds[2i+1]]``."""
    data = np.frombuffer(b"".join(EDGE * DEPTH + t + EDGE for t in texts) + EDGE * DEPTH, np.uint8).astype(np.int64)
    sizes = np.array([len(t) + DEPTH + 1 for t in texts])
    ends = np.cumsum(sizes)
    codes = data[: ends[-1]].copy()
    for ahead in range(1, DEPTH + 1):
        codes <<= 8
        codes |= data[ahead : ahead + ends[-1]]
    bounds = np.stack([ends - sizes, ends - DEPTH], axis=1).ravel()
    return codes, bounds


def text_grams(texts: list[bytes]) -> np.ndarray:
    codes, bounds = gram_codes(texts)
    inside = np.ones(len(codes), bool)
    inside[(bounds[1::2, None] + np.arange(DEPTH)).ravel()] = False
    return codes[inside]


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
    keys, at = np.unique(keys, return_inverse=True)
    return keys, np.bincount(at, counts, len(keys)).astype(np.int64)


def _count(batches):
    """Grams and words of a task with their occurrences in training texts.

    Grams of other texts count 0, so that the model values them as well.
    """
    names = ["gram", "word", "n"]
    grams: list[tuple] = []
    words: Counter = Counter()

    def flush():
        keys, counts = _merged([(np.zeros(0, np.int64),) * 2, *grams])
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.nulls(len(keys), pa.binary()), pa.array(counts)], names)
        found = pa.array(words.keys(), pa.binary()), pa.array(words.values(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.nulls(len(words), pa.int64()), *found], names)
        grams.clear()
        words.clear()

    for batch in batches:
        for start in range(0, batch.num_rows, 512):
            held_out, texts = (c.to_pylist() for c in batch.slice(start, 512).columns)
            for other in (False, True):
                for part in slices([t for t, out in zip(texts, held_out, strict=True) if out == other]):
                    keys, counts = np.unique(text_grams(part), return_counts=True)
                    grams.append((keys, counts * (not other)))
                    if not other:
                        for text in part:
                            words.update(words_of(text))
                    if len(grams) == 8:
                        grams[:] = [_merged(grams)]
                    if len(words) > HELD_WORDS or len(grams[0][0]) > HELD_GRAMS:
                        yield from flush()
    yield from flush()


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series for x > 0, after a shift that makes it exact to about 1e-10."""
    shift = np.prod([x + k for k in range(7)], axis=0) if x.size else x
    y = x + 7
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - np.log(shift)


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives any order of these bits."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def weigh(zeros: np.ndarray, ones: np.ndarray, deeper: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log weighted probability of nodes, and how far each believes its own estimate.

    ``deeper`` is the sum of the log weighted probabilities of a node's children.
    """
    own = log_estimate(zeros, ones)
    weighted = np.logaddexp(own, deeper) - np.log(2)
    return weighted, np.exp(own - np.log(2) - weighted)


def _subtree(table: pa.Table) -> pa.Table:
    """Weighs the contexts that share their last two bytes, a few hundredths of all distinct grams.

    Returns for each gram the probability of its next byte's 8 bits as seen from
    depth 2, and for each bit place the node at depth 2 itself.
    """
    gram, n = table.column("gram").to_numpy(), table.column("n").to_numpy().astype(np.float64)
    last, next_byte = int(gram[0] >> 8 & 0xFF), gram & 0xFF
    chances = np.empty((len(gram), 8), np.float32)
    tops = []
    for bit in range(8):
        place = (next_byte | 256) >> (8 - bit)
        is_one = next_byte >> (7 - bit) & 1
        chance = deeper = below = None
        for depth in range(DEPTH, 1, -1):
            # The node: the depth's last context bytes, then the bits already known.
            context = gram >> 8 & ((1 << 8 * depth) - 1)
            nodes, first, at = np.unique(context << 8 | place, return_index=True, return_inverse=True)
            zeros, ones = (np.bincount(at, n * (is_one == side), len(nodes)) for side in (0, 1))
            estimate = (np.where(is_one == 1, ones[at], zeros[at]) + 0.5) / (zeros + ones + 1)[at]
            if chance is None:
                weighted, chance = log_estimate(zeros, ones), estimate
            else:
                weighted, trust = weigh(zeros, ones, np.bincount(at[below], deeper, len(nodes)))
                chance = trust[at] * estimate + (1 - trust[at]) * chance
            deeper, below = weighted, first
        chances[:, bit] = chance
        tops.append((nodes & 0xFF | last << 8, zeros, ones, weighted))
    node, zeros, ones, weighted = (np.concatenate(x) for x in zip(*tops, strict=True))
    rows, up = len(gram), len(node)
    probabilities = pa.array(list(chances), pa.list_(pa.float32()))
    return pa.table(
        {
            "gram": pa.concat_arrays([pa.array(gram), pa.nulls(up, pa.int64())]),
            "n": pa.concat_arrays([table.column("n").combine_chunks(), pa.nulls(up, pa.int64())]),
            "chances": pa.concat_arrays([probabilities, pa.nulls(up, probabilities.type)]),
            "node": pa.concat_arrays([pa.nulls(rows, pa.int64()), pa.array(node)]),
            **{
                name: pa.concat_arrays([pa.nulls(rows, pa.float64()), pa.array(values)])
                for name, values in (("zeros", zeros), ("ones", ones), ("weighted", weighted))
            },
        }
    )


def _top_of_tree(nodes: DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
    """(trust, chance of a 1) at depths 1 and 0; 65,280 nodes at most reach the driver."""
    rows = nodes.groupBy("node").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "weighted"))).toPandas()
    zeros, ones, deeper = (np.zeros(1 << 16) for _ in range(3))
    for grid, name in ((zeros, "zeros"), (ones, "ones"), (deeper, "weighted")):
        grid[rows["node"].to_numpy(np.int64)] = rows[name]
    levels = []
    for _ in range(2):
        deeper, trust = weigh(zeros, ones, deeper)
        levels.append((trust, (ones + 0.5) / (zeros + ones + 1)))
        zeros, ones, deeper = (x.reshape(-1, 256).sum(axis=0) for x in (zeros, ones, deeper))
    return levels


def gram_scores(grams: DataFrame) -> DataFrame:
    """(gram, n, value): ``value`` is the log10 probability of a gram's last byte after the other five.

    ``grams`` has every gram to be scored and its count ``n`` in the training
    texts, 0 for those that never occur there.
    """
    trees = write_through(
        grams.groupBy(F.expr("gram >> 8 & 65535").alias("last_two")).applyInArrow(
            _subtree, "gram long, n long, chances array<float>, node long, zeros double, ones double, weighted double"
        )
    )
    levels = _top_of_tree(trees.where("node is not null"))

    def finish(batches):
        for batch in batches:
            gram = batch.column(0).to_numpy()
            chance = batch.column(2).flatten().to_numpy().reshape(-1, 8).astype(np.float64)
            next_byte, last = (gram & 0xFF)[:, None], (gram >> 8 & 0xFF)[:, None]
            bits = np.arange(8)
            place, is_one = (next_byte | 256) >> (8 - bits), next_byte >> (7 - bits) & 1
            for (trust, one), at in zip(levels, (last << 8 | place, place), strict=True):
                estimate = np.where(is_one == 1, one[at], 1 - one[at])
                chance = trust[at] * estimate + (1 - trust[at]) * chance
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(np.log10(chance).sum(axis=1))], ["gram", "n", "value"])

    return trees.where("gram is not null").select("gram", "n", "chances").mapInArrow(finish, "gram long, n long, value double")


def frequent(table: DataFrame, key: str, place: Column) -> pa.Table:
    """(key, value) of the most frequent key in each place."""
    best = table.groupBy(place).agg(F.max_by(F.struct(key, "value"), "n").alias("best"))
    return best.select(f"best.{key}", "best.value").toArrow()


class Lookup:
    """Values of frequent grams by direct addressing, and counts of frequent words."""

    def __init__(self, grams: pa.Table, words: pa.Table) -> None:
        self.keys = np.full(GRAM_PLACES, -1, np.int64)
        self.values = np.zeros(GRAM_PLACES, np.float32)
        codes = grams.column(0).to_numpy()
        at = codes % GRAM_PLACES
        self.keys[at], self.values[at] = codes, grams.column(1).to_numpy()
        self.counts = dict(zip(words.column(0).to_pylist(), words.column(1).to_pylist(), strict=True))

    def grams(self, texts: list[bytes]) -> tuple[np.ndarray, list[np.ndarray]]:
        """Sum of the values found in each text, and its grams that the table lacks."""
        codes, bounds = gram_codes(texts)
        at = codes % GRAM_PLACES
        missing = self.keys[at] != codes
        values = self.values[at].astype(np.float64)
        values[missing] = 0
        sums = np.add.reduceat(values, bounds)[::2]
        places = np.flatnonzero(missing)
        cuts = np.searchsorted(places, bounds).reshape(-1, 2)
        return sums, [codes[places[a:b]] for a, b in cuts]

    def words(self, text: bytes) -> tuple[int, int, float, list[bytes]]:
        """Number of words, those known and the sum of their logs, and words that the table lacks."""
        words = words_of(text)
        counts = np.array([*map(self.counts.get, words, repeat(0))])
        lacking = [words[i] for i in np.flatnonzero(counts == 0)]
        return len(words), len(words) - len(lacking), float(np.log10(counts + 1).sum()), lacking


def score_texts(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores every text by a model of those rows where ``training`` is true.

    Returns per row: doc_id, held_out, n_tokens, n_known, train_tokens,
    base_score, score.  Texts are lower-cased (A-Z).  ``score`` is the log10
    probability of the text and its end.  ``base_score`` is that of its words
    and the end by their add-one shares in the training texts.  Null texts are
    empty; without training texts every bit has an even chance.
    """
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), F.coalesce(~training, F.lit(True)).alias("held_out"), F.col(text).alias("text")
    )
    counts = write_through(
        rows.select("held_out", "text")
        .mapInArrow(_count, "gram long, word binary, n long")
        .groupBy("gram", "word")
        .agg(F.sum("n").alias("n"))
    )
    words = counts.where("word is not null").select("word", "n", F.col("n").alias("value"))
    train_tokens, vocabulary = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    grams = write_through(gram_scores(counts.where("gram is not null").select("gram", "n")))
    shared = docs.sparkSession.sparkContext.broadcast(
        (
            frequent(grams, "gram", F.pmod("gram", F.lit(GRAM_PLACES))),
            frequent(words, "word", F.pmod(F.xxhash64("word"), F.lit(WORD_PLACES))),
        )
    )

    def score(batches):
        lookup = Lookup(*shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                some = batch.slice(start, 512)
                sums, rare_grams, by_words = [], [], []
                for part in slices(some.column("text").to_pylist()):
                    found, lacking = lookup.grams(part)
                    sums.append(found)
                    rare_grams += lacking
                    by_words += map(lookup.words, part)
                sizes, known, logs, rare_words = zip(*by_words, strict=True)
                made = [sizes, known, logs, np.concatenate(sums)]
                yield pa.RecordBatch.from_arrays(
                    [
                        some.column("doc_id"),
                        some.column("held_out"),
                        *map(pa.array, made),
                        pa.array(rare_grams, pa.list_(pa.int64())),
                        pa.array(rare_words, pa.list_(pa.binary())),
                    ],
                    SCORED.names,
                )

    scored = write_through(rows.mapInArrow(score, SCORED).withColumn("row", F.monotonically_increasing_id()))
    of_grams = (
        scored.select("row", F.explode("rare_grams").alias("gram"))
        .join(grams.select("gram", "value"), "gram")
        .select("row", F.col("value").alias("score"), F.lit(0).alias("known"), F.lit(0.0).alias("logs"))
    )
    of_words = (
        scored.select("row", F.explode("rare_words").alias("word"))
        .join(words.select("word", "n"), "word")
        .select("row", F.lit(0.0), F.lit(1), F.log10(F.col("n") + 1))
    )
    rest = of_grams.union(of_words).groupBy("row").agg(*(F.sum(c).alias(f"more_{c}") for c in ("score", "known", "logs")))
    more = {c: F.coalesce(f"more_{c}", F.lit(0)) for c in ("score", "known", "logs")}
    per_token = F.log10(F.lit(float(train_tokens + vocabulary + 1)))
    return scored.drop("rare_grams", "rare_words").join(rest, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + more["known"]).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("word_logs") + more["logs"] - F.col("n_tokens") * per_token).alias("base_score"),
        (F.col("score") + more["score"]).alias("score"),
    )
