"""Removes lines that repeat an earlier line of the corpus, up to some edits.

Two lines are close if they are at most ``EDITS`` characters apart, or, from
``LONG_CHARS`` characters on, if at most one word in ``WORDS_PER_EDIT`` of the
shorter one is changed, added or missing.  Both searches find every close pair:

* Lines ``EDITS`` characters apart, cut into one segment more than that, share a
  segment untouched, shifted by no more than the edits before it.  So each line is
  indexed by its segments and its length, and probes the index of lines as long as
  itself or slightly shorter with the substrings that such a shift allows.
* A changed word breaks ``GRAM`` word grams at most.  So of all grams in one fixed
  order, the first few of each line, one more than its edits can break, have one in
  common.  Long grams come first in that order, as they are rare.

Of the lines that meet, pairs whose words alone differ too much are left out
first: an edit changes how often a few words occur, and so only as many of the
marks that tell odd counts from even ones.  The rest is checked by a banded edit
distance.  Everything runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from progress_analytics.llm.batches import free_name
from progress_analytics.llm.components import connected_components
from progress_analytics.plans.checkpoints import write_through

EDITS = 2
#: Lines from this length on may also differ in one of so many words.
LONG_CHARS = 60
WORDS_PER_EDIT = 10
GRAM = 3
#: Words end at a space; in scripts without spaces each character is a word.
WORD_BREAK = r" |(?<=[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])(?!\z)"
#: All of these scripts lie in these ranges, which are quicker to test for.
MAYBE_UNSPACED = r"[\u0E00-\u1FFF\u2E80-\x{10FFFF}]"
#: Shorter lines are compared for equality only.
MIN_CHARS = 16
#: Headings and short sentences repeat by chance, so a short line counts as repeated from so many documents on.
SHORT_LINE_DOCS = 5
#: Rows of one number each that may be broadcast, 16 MB at most.
BROADCAST_ROWS = 1_000_000


def _segment_keys(line: Column) -> Column:
    """Index keys of a line (first ``EDITS + 1`` elements), then its other probe keys.

    The index keys also find lines of the same length with the segment in place.

    A key is a hash of the indexed line's length, the segment's number and its
    text.  For segment i of a line shorter by d, starts that leave more than i
    edits before it, or more than the rest behind it, need no probe.
    """
    parts, size = EDITS + 1, F.length(line)

    def key(length: Column, i: int, shift: int) -> Column:
        start = F.floor(length * i / parts)
        width = F.floor(length * (i + 1) / parts) - start
        piece = F.substring(line, (start + shift + 1).cast("int"), width.cast("int"))
        return F.xxhash64(length, F.lit(i), piece)

    index = [key(size, i, 0) for i in range(parts)]
    probes = [
        key(size - shorter, i, shift)
        for shorter in range(EDITS + 1)
        for i in range(parts)
        for shift in range(max(-i, shorter - (EDITS - i)), min(i, shorter + EDITS - i) + 1)
        if shorter or shift
    ]
    return F.array(*index, *probes)


def _lines(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(doc_id, text_hash, place, line, line_id) of each line, but for short ones without a letter or digit."""
    lines = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.xxhash64(text).alias("text_hash"),
        F.posexplode(F.split(F.col(text), "\n")).alias("place", "line"),
    )
    # Blank lines, rules and brackets are layout.
    wanted = (F.length("line") >= MIN_CHARS) | F.col("line").rlike(r"[\p{L}\p{N}]")
    return lines.where(wanted).withColumn("line_id", F.xxhash64("line"))


def _words(line: Column) -> Column:
    return F.when(line.rlike(MAYBE_UNSPACED), F.split(line, WORD_BREAK)).otherwise(F.split(line, " "))


def _word_edits(line: Column, words: Column) -> Column:
    """Words in which another line may differ."""
    return F.when(F.length(line) >= LONG_CHARS, F.floor(F.size(words) / WORDS_PER_EDIT)).otherwise(0).cast("int")


def _word_numbers(words: Column) -> Column:
    """A hash of each word with the word's length in front; a few of them can be added up."""

    def number(word: Column) -> Column:
        size = F.least(F.octet_length(word), F.lit(63)).cast("long")
        return F.shiftleft(size, 55).bitwiseOR(F.shiftrightunsigned(F.xxhash64(word), 11))

    return F.transform(words, number)


def _gram_keys(numbers: str, word_edits: Column) -> Column:
    """The first word grams of a line, longest first, one more than its edits can break."""
    firsts = F.slice(numbers, 1, F.greatest(F.size(numbers) - (GRAM - 1), F.lit(0)))
    grams = F.transform(firsts, lambda n, i: sum((F.get(numbers, i + k) for k in range(1, GRAM)), n))
    first = F.slice(F.sort_array(F.array_distinct(grams), asc=False), 1, word_edits * GRAM + 1)
    return F.when(word_edits > 0, first).otherwise(F.array().cast("array<bigint>"))


def _odd_words(numbers: str, half: int) -> Column:
    """64 marks, each telling whether an odd number of the line's words falls on it; there are two halves."""

    def turn(marks: Column, number: Column) -> Column:
        mark = F.call_function("shiftleft", F.lit(1).cast("long"), number.bitwiseAND(63).cast("int"))
        return F.when(number.bitwiseAND(64) == 64 * half, marks.bitwiseXOR(mark)).otherwise(marks)

    return F.aggregate(numbers, F.lit(0).cast("long"), turn)


def _word_signs(words: Column) -> Column:
    """A text with one character for each word, so that its edits are those of the words."""
    sign = F.transform(words, lambda w: F.hex(F.pmod(F.xxhash64(w), F.lit(0xF0000)) + 0x10000))
    return F.decode(F.unhex(F.concat(F.lit("000"), F.array_join(sign, "000"))), "UTF-32")


def _candidates(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines that share a key, as (key, line_id, indexed, low), and their texts.

    ``low`` is the smallest id that has the key.
    """
    split = lines.select("line_id", "line", _words(F.col("line")).alias("words"))
    split = split.withColumns(
        {"word_edits": _word_edits(F.col("line"), F.col("words")), "numbers": _word_numbers(F.col("words"))}
    )
    # Lines EDITS characters apart are at most 2 * EDITS words apart, which the grams of longer lines cover.
    covered = (F.size("words") >= 2 * EDITS * WORDS_PER_EDIT + EDITS) & (F.length("line") >= LONG_CHARS + EDITS)
    nothing = F.array().cast("array<bigint>")
    keyed = split.select(
        "line_id",
        _gram_keys("numbers", F.col("word_edits")).alias("grams"),
        F.when(covered, nothing).otherwise(_segment_keys(F.col("line"))).alias("segments"),
    ).distinct()
    keys = keyed.select(
        "line_id",
        (F.size("grams") + EDITS + 1).alias("n_indexed"),
        F.posexplode(F.concat("grams", "segments")).alias("n", "key"),
    ).select("key", "line_id", (F.col("n") < F.col("n_indexed")).alias("indexed"))
    bucket = Window.partitionBy("key")
    keys = keys.withColumns(
        {"low": F.min("line_id").over(bucket), "high": F.max("line_id").over(bucket), "found": F.max("indexed").over(bucket)}
    )
    # Few keys have two lines and one of them in the index.
    met = write_through(keys.where((F.col("low") != F.col("high")) & F.col("found")).drop("high", "found"))
    wanted = write_through(met.select("line_id").distinct())
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    # Words are only split for lines that are wanted, and once for each.
    texts = lines.select("line_id", "line").join(wanted, "line_id").distinct()
    texts = texts.withColumn("words", _words(F.col("line")))
    texts = texts.withColumns(
        {"word_edits": _word_edits(F.col("line"), F.col("words")), "numbers": _word_numbers(F.col("words"))}
    )
    return met, write_through(
        texts.select(
            "line_id",
            F.size("words").alias("n_words"),
            "word_edits",
            *(_odd_words("numbers", half).alias(f"odd_{half}") for half in (0, 1)),
            F.when(~covered, F.col("line")).alias("line"),
            F.when(F.col("word_edits") > 0, _word_signs(F.col("words"))).alias("signs"),
        )
    )


def _renamed(frame: DataFrame) -> DataFrame:
    return frame.select(*(F.col(c).alias(c if c == "key" else f"a_{c}") for c in frame.columns))


def _like_worded() -> Column:
    """False for lines whose numbers of words, or marks of odd words, are too far apart."""
    allowed = F.least("a_word_edits", "word_edits")
    turned = sum(F.bit_count(F.col(f"a_odd_{half}").bitwiseXOR(F.col(f"odd_{half}"))) for half in (0, 1))
    # An edit of a character can join two words into one or part them, which changes three words.
    marks = F.greatest(F.lit(3 * EDITS), 2 * allowed)
    return (F.abs(F.col("a_n_words") - F.col("n_words")) <= F.greatest(F.lit(EDITS), allowed)) & (turned <= marks)


def _near() -> Column:
    allowed = F.least("a_word_edits", "word_edits")
    by_words = F.call_function("levenshtein", F.col("a_signs"), F.col("signs"), allowed) >= 0
    return (F.levenshtein("a_line", "line", EDITS) >= 0) | ((allowed > 0) & by_words)


def _marks(texts: DataFrame) -> DataFrame:
    return texts.drop("line", "signs")


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """(a, b): those of the pairs (a_line_id, line_id) that are close; texts are fetched for them alone."""
    pairs = write_through(pairs.select("a_line_id", "line_id").distinct())
    near = pairs.join(texts, "line_id").join(_renamed(texts), "a_line_id").where(_near())
    return write_through(near.select(F.least("a_line_id", "line_id").alias("a"), F.greatest("a_line_id", "line_id").alias("b")))


def _close_pairs(met: DataFrame, texts: DataFrame) -> DataFrame:
    """(a, b): close lines that share a key and are of different ``group``."""
    probes = met.join(_marks(texts), "line_id")
    pairs = _renamed(probes.where("indexed")).join(probes, "key").where((F.col("a_group") != F.col("group")) & _like_worded())
    ordered = pairs.select(F.least("a_line_id", "line_id").alias("a_line_id"), F.greatest("a_line_id", "line_id").alias("line_id"))
    return _verified(ordered, texts)


def similar_lines(lines: DataFrame) -> DataFrame:
    """(a, b): ids of all pairs of distinct lines that are close.

    ``lines`` has ``line`` and its hash ``line_id``.  Repeated lines are
    compared once.  Texts are fetched for candidates only.
    """
    met, texts = _candidates(lines)
    return _close_pairs(met.withColumn("group", F.col("line_id")), texts)


def line_groups(lines: DataFrame) -> DataFrame:
    """(node, component): lines linked by chains of close pairs.

    The lines of a key are first compared with one of them, which links most
    variants of a line.  Only lines still apart are then compared in pairs.
    """
    met, texts = _candidates(lines)
    pairs = met.where("line_id != low").select("line_id", F.col("low").alias("a_line_id")).distinct()
    marks = _marks(texts)
    stars = _verified(pairs.join(marks, "line_id").join(_renamed(marks), "a_line_id").where(_like_worded()), texts)
    groups = connected_components(stars)
    bucket = Window.partitionBy("key")
    apart = (
        met.join(groups, met["line_id"] == groups["node"], "left")
        .select("key", "line_id", "indexed", F.coalesce("component", "line_id").alias("group"))
        .withColumns({"lowest": F.min("group").over(bucket), "highest": F.max("group").over(bucket)})
        .where("lowest != highest")
        .drop("lowest", "highest")
    )
    return connected_components(stars.union(_close_pairs(apart, texts)))


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, text_hash, removed): places of the lines to remove from each document.

    Lines linked by chains of close pairs form a class.  A class keeps its first
    line by document id and place; all its others go.  A line under ``MIN_CHARS``
    characters is a class of its own, if ``SHORT_LINE_DOCS`` documents have it.
    """
    lines = _lines(docs, doc_id, text)
    short = F.length("line") < MIN_CHARS
    uses = write_through(lines.select("doc_id", "text_hash", "place", "line_id", short.alias("short")))
    groups = line_groups(lines.where(~short))
    at = F.struct("doc_id", "text_hash", "place")
    firsts = uses.where("not short").groupBy("line_id").agg(F.min(at).alias("first"), F.count("*").alias("n"))
    placed = firsts.join(groups, firsts["line_id"] == groups["node"], "left")
    placed = placed.select("line_id", "first", "n", F.coalesce("component", "line_id").alias("group"))
    kept = placed.groupBy("group").agg(F.min("first").alias("first"), F.sum("n").alias("n")).where("n > 1")
    lookup = placed.select("line_id", "group").join(kept, "group").select("line_id", "first")
    by_doc = uses.where("short").groupBy("line_id", "doc_id", "text_hash").agg(F.min("place").alias("place"))
    common = by_doc.groupBy("line_id").agg(F.min(at).alias("first"), F.count("*").alias("n_docs"))
    lookup = lookup.union(common.where(F.col("n_docs") >= SHORT_LINE_DOCS).select("line_id", "first"))
    extra = uses.join(lookup, "line_id").where(at != F.col("first"))
    return extra.groupBy("doc_id", "text_hash").agg(F.collect_set("place").alias("removed"))


def without_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and ``n_removed_lines``.

    Every document stays, if need be with an empty text.  Null texts stay null.
    Short lines without a letter or digit stay.  Rows with equal id and text
    count as one document and are treated alike.
    """
    docs = docs.drop("n_removed_lines")
    of_id, of_text, places = (free_name(name, docs.columns) for name in ("removed_id", "removed_hash", "removed"))
    marked = docs.join(
        repeated_lines(docs, doc_id, text).toDF(of_id, of_text, places),
        F.col(doc_id).eqNullSafe(F.col(of_id)) & (F.xxhash64(F.col(text)) == F.col(of_text)),
        "left",
    )
    rest = F.filter(F.split(text, "\n"), lambda line, place: ~F.array_contains(places, place))
    return marked.withColumns(
        {
            text: F.when(F.col(places).isNull(), F.col(text)).otherwise(F.array_join(rest, "\n")),
            "n_removed_lines": F.when(F.col(places).isNull(), 0).otherwise(F.size(places)),
        }
    ).drop(of_id, of_text, places)
