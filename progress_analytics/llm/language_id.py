"""Language identification with error-correcting output codes.

Every language gets a codeword of bits.  For each bit a binary classifier over
hashed letter n-grams tells languages with a 1 from those with a 0, and a text
gets the language whose codeword lies nearest to the predicted bits, where
clear-cut bits weigh more.  One wrong bit is outvoted by the others.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from progress_analytics.llm.batches import SLICE_ROWS, with_computed

UNDETERMINED = "und"
BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS

#: Bytes as they count for n-grams: ASCII letters and bytes of other letters
#: stay, everything else is a gap.
LETTERS = np.array([b if b > 127 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """``weights``: n-gram bucket x bit; ``spread``: a typical margin of each bit."""

    languages: tuple[str, ...]
    codes: np.ndarray  # language x bit, each +1 or -1
    weights: np.ndarray
    spread: np.ndarray


def code_words(n: int) -> np.ndarray:
    """Codewords of +1 and -1 for ``n`` languages, a row each.

    Up to 7 languages: every way to split them in two, once.  Beyond that the
    columns are drawn at random, and the draw whose closest two codewords lie
    farthest apart is taken.
    """
    if n <= 7:
        splits = [[(k >> i) & 1 for i in range(n)] for k in range(1, 1 << n, 2) if k != (1 << n) - 1]
        return np.array(splits or [[1]] * 1, np.int8).T.reshape(n, -1) * 2 - 1
    rng = np.random.default_rng(0)
    width = int(np.ceil(10 * np.log2(n)))
    best, best_gap = None, -1
    for _ in range(50):
        draw = rng.integers(0, 2, (n, width)).astype(np.int8) * 2 - 1
        product = draw.astype(np.int32) @ draw.T
        np.fill_diagonal(product, -width)
        if (gap := width - product.max()) > best_gap and (abs(draw.sum(axis=0)) < n).all():
            best, best_gap = draw, gap
    return best


def gram_buckets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all three-byte grams of lower-cased texts, and where each text starts."""
    parts = [b" " + (text or "").lower().encode() + b"  " for text in texts]
    starts = np.cumsum([0] + [len(p) for p in parts[:-1]])
    data = LETTERS[np.frombuffer(b"".join(parts) + b"  ", np.uint8)]
    code = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    return (code * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS), starts


def train(labelled: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
    """Fits the bit classifiers on every row with a language.

    Each task counts n-grams by language; the driver receives one number per
    language and bucket, 32768 for each language however large the corpus is.
    """

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                texts, names = (c.to_pylist() for c in batch.slice(start, SLICE_ROWS).columns)
                for name in set(names):
                    buckets, _ = gram_buckets([t for t, n in zip(texts, names, strict=True) if n == name])
                    found = np.bincount(buckets, minlength=BUCKETS)
                    totals[name] = totals[name] + found if name in totals else found
        for name, found in totals.items():
            used = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(used), pa.string()), pa.array(used), pa.array(found[used])],
                ["language", "bucket", "n"],
            )

    rows = (
        labelled.where(F.col(language).isNotNull())
        .select(F.col(text), F.col(language))
        .mapInArrow(count, "language string, bucket long, n long")
        .groupBy("language", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = tuple(sorted(rows["language"].unique()))
    if not languages:
        return LanguageModel((), np.zeros((0, 0)), np.zeros((BUCKETS, 0)), np.zeros(0))
    counts = np.zeros((len(languages), BUCKETS))
    counts[np.searchsorted(languages, rows["language"]), rows["bucket"]] = rows["n"]
    shares = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
    codes = code_words(len(languages))
    weights = np.zeros((BUCKETS, codes.shape[1]))
    spread = np.ones(codes.shape[1])
    for bit in range(codes.shape[1]) if len(languages) > 1 else ():
        ones, zeros = (shares[codes[:, bit] == side].mean(axis=0) for side in (1, -1))
        weights[:, bit] = np.log(ones / zeros)
        spread[bit] = ((ones - zeros) * weights[:, bit]).sum() / 2
    return LanguageModel(languages, codes, weights.astype(np.float32), np.maximum(spread, 1e-9))


def decode(model: LanguageModel, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest codeword of each row of margins, and its share of the belief (0 to 1)."""
    scaled = np.clip(margins / model.spread, -4, 4)
    certainty = model.spread / model.spread.sum()
    loss = np.stack([(np.exp(-scaled * code) * certainty).sum(axis=1) for code in model.codes], axis=1)
    belief = np.exp(-4 * (loss - loss.min(axis=1, keepdims=True)))
    belief /= belief.sum(axis=1, keepdims=True)
    best = loss.argmin(axis=1)
    return best, belief[np.arange(len(best)), best]


def identify(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    keep: list[str] | None = None,
    ambiguous_below: float = 0.6,
) -> DataFrame:
    """``keep`` columns (all by default) with ``lang_pred``, ``score`` and ``ambiguous``.

    A null text, a text without a letter and every text under a model without
    languages get ``und`` with score 0 and count as ambiguous.  The result
    depends on the text alone.
    """
    schema = T.StructType(
        [
            T.StructField("lang_pred", T.StringType()),
            T.StructField("score", T.DoubleType()),
            T.StructField("ambiguous", T.BooleanType()),
        ]
    )

    def predict(texts: list[str | None]) -> dict[str, list]:
        names, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        rows = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))] if model.languages else []
        if rows:
            buckets, starts = gram_buckets([texts[i] for i in rows])
            sizes = np.diff([*starts, len(buckets)])[:, None]
            sums = [np.add.reduceat(model.weights[:, b][buckets], starts) for b in range(model.weights.shape[1])]
            best, belief = decode(model, np.stack(sums, axis=1) / sizes)
            for i, k, score in zip(rows, best, belief, strict=True):
                names[i], scores[i] = model.languages[k], float(score)
        return {"lang_pred": names, "score": scores, "ambiguous": [s < ambiguous_below for s in scores]}

    return with_computed(docs, [text], schema, predict, keep)
