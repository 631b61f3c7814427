"""Finds passages of test items in training documents, edited copies included.

A copy with few enough edits keeps some run of neighbouring words intact.  Every
gram of an item that is no longer than such a run is a seed, so each copy holds
one.  Where a document has as many seeds as a copy must have, the item is
aligned with the words around them by the Smith-Waterman method, which allows
for changed, added and missing words.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from progress_analytics.llm.batches import with_computed

#: Words of a seed at most; longer ones would miss copies, shorter ones occur by chance.
GRAM = 3
#: Items that are searched for in one pass over the documents.
BLOCK_ITEMS = 20_000

#: ASCII letters in lower case, digits and bytes of other letters; the rest separates words.
NORMAL = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))

MATCHES = T.ArrayType(
    T.StructType(
        [
            T.StructField("item_id", T.LongType()),
            T.StructField("similarity", T.DoubleType()),
            T.StructField("first_word", T.LongType()),
            T.StructField("last_word", T.LongType()),
        ]
    )
)


@dataclass(frozen=True)
class Item:
    item_id: int
    words: list[bytes]


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(NORMAL).split()


def grams_of(words: list[bytes], size: int):
    return zip(*(words[i:] for i in range(size)), strict=False)


def most_edits(n_words: int, least: float) -> int:
    """Edits that a copy may have at most: each one costs 1 of the item's ``n_words``."""
    return math.floor((1 - least) * n_words + 1e-9)


def seed_size(n_words: int, least: float) -> int:
    """Words of a seed: the most edits leave one run of at least that many intact."""
    return max(1, min(GRAM, math.ceil(n_words / (most_edits(n_words, least) + 1))))


def fewest_seeds(n_words: int, least: float) -> int:
    """Places with a seed that every copy has.

    With e edits, ``least * n_words + e`` words match at least, in e + 1 runs at
    most, and a run holds ``seed_size - 1`` seeds fewer than words.
    """
    size = seed_size(n_words, least)
    return max(
        1, min(math.ceil(least * n_words - 1e-9) + e - (size - 1) * (e + 1) for e in (0, most_edits(n_words, least)))
    )


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Best local alignment: score, and first and last matched place in ``passage``.

    A match counts 1; a change, an added and a missing word each count -1.
    """
    n = len(passage)
    places = np.arange(n + 1)
    row, origin = np.zeros(n + 1, np.int64), places.copy()
    best = (0, 0, 0)
    for word in item:
        step = np.where(passage == word, 1, -1)
        up, across = row - 1, np.r_[0, row[:-1] + step]
        start = np.where(across >= up, np.r_[0, origin[:-1]], origin)
        score = np.maximum(across, up)
        start = np.where(score > 0, start, places)
        score = np.maximum(score, 0)
        # A word missing in the item: carry the best earlier score at -1 a place.
        raised = score + places
        carried = np.maximum.accumulate(raised)
        source = np.maximum.accumulate(np.where(raised == carried, places, 0))
        row, origin = carried - places, start[source]
        top = int(row.argmax())
        if row[top] > best[0]:
            best = (int(row[top]), int(origin[top]), top - 1)
    return best


def read_items(benchmark: DataFrame, item_id: str, text: str, min_words: int) -> Iterator[list[Item]]:
    """The test items in blocks of bounded size, each read when it is asked for."""
    rows = benchmark.where(F.col(text).isNotNull()).select(F.col(item_id).cast("long"), text).toLocalIterator()
    block: list[Item] = []
    for number, content in rows:
        if len(words := words_of(content)) >= min_words:
            block.append(Item(number, words))
            if len(block) == BLOCK_ITEMS:
                yield block
                block = []
    if block:
        yield block


def seeds_of(items: list[Item], least: float) -> dict[tuple, list[tuple[int, int]]]:
    """Every seed with its items and places."""
    seeds: dict[tuple, list[tuple[int, int]]] = defaultdict(list)
    for number, item in enumerate(items):
        for place, gram in enumerate(grams_of(item.words, seed_size(len(item.words), least))):
            seeds[gram].append((number, place))
    return dict(seeds)


def find_items(
    words: list[bytes], items: list[Item], seeds: dict[tuple, list[tuple[int, int]]], least: float
) -> list[tuple[int, float, int, int]]:
    """Items aligned with a share of at least ``least`` of their words, best place each."""
    spans: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    for length in range(1, GRAM + 1):
        hits = seeds.keys() & set(grams_of(words, length))
        for at, gram in enumerate(grams_of(words, length) if hits else ()):
            if gram in hits:
                for number, place in seeds[gram]:
                    size = len(items[number].words)
                    slack = most_edits(size, least)
                    spans[number].append((max(0, at - place - slack), at - place + size + slack, at))
    found = []
    for number, places in spans.items():
        item, merged = items[number], []
        needed = fewest_seeds(len(item.words), least)
        if len(places) < needed:
            continue
        for a, b, at in sorted(places):
            if merged and a <= merged[-1][1]:
                merged[-1][1] = max(b, merged[-1][1])
                merged[-1][2].add(at)
            else:
                merged.append([a, b, {at}])
        merged = [(a, b) for a, b, at in merged if len(at) >= needed]
        if not merged:
            continue
        known = {word: k for k, word in enumerate(dict.fromkeys(item.words))}
        pattern = np.array([known[w] for w in item.words])
        best = (0, 0, 0)
        for a, b in merged:
            score, first, last = align(pattern, np.array([known.get(w, -1) for w in words[a:b]]))
            best = max(best, (score, a + first, a + last), key=lambda x: x[0])
        if best[0] >= least * len(item.words):
            found.append((item.item_id, best[0] / len(item.words), best[1], best[2]))
    return sorted(found, key=lambda match: (match[0] is not None, match))


def with_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    min_similarity: float = 0.6,
    min_words: int = 5,
    keep: list[str] | None = None,
) -> DataFrame:
    """``keep`` columns (all by default) and ``matches``, the test items found in each text.

    ``similarity`` is the alignment's score as a share of the item's length: 1
    for an exact copy, less by 2/length for each changed word.  Texts match
    whatever their letter case, punctuation and line breaks.  Null and empty
    texts match nothing, nor do items under ``min_words`` words, which occur by
    chance.  Repeated items are reported one by one.  Documents are never
    shuffled; a benchmark of any size is searched for in blocks.
    """
    context = docs.sparkSession.sparkContext
    schema = T.StructType([T.StructField("matches", MATCHES)])
    keep = [c for c in (docs.columns if keep is None else keep) if c != "matches"]
    result = docs.select(*keep, *([] if text in keep else [text])).withColumn("matches", F.array().cast(MATCHES))
    for items in read_items(benchmark, item_id, item_text, min_words):
        shared = context.broadcast((items, seeds_of(items, min_similarity)))
        del items  # so that the next block is read into free memory

        def search(texts: list[str | None], before: list[list], shared=shared) -> dict[str, list]:
            items, seeds = shared.value
            return {
                "matches": [
                    [tuple(m.values()) for m in old] + find_items(words_of(t), items, seeds, min_similarity)
                    for t, old in zip(texts, before, strict=True)
                ]
            }

        result = with_computed(result, [text, "matches"], schema, search)
    return result.select(*keep, "matches")
