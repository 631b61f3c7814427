"""Operators on words, lines and fingerprints against brute force."""

import random
import re
import weakref
from itertools import combinations

import numpy as np
import pytest
import xxhash

from progress_analytics.llm import decontamination, language_id, line_dedup, quality_rules, simhash_dedup
from progress_analytics.llm.components import connected_components

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def groups_of(nodes, links):
    """Smallest node reachable from each node."""
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            smaller = min(low[a], low[b])
            changed |= low[a] != smaller or low[b] != smaller
            low[a] = low[b] = smaller
    return low


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        old, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            old, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, old + (x != y))
    return row[-1]


def test_components_of_random_graphs(spark):
    rng = random.Random(3)
    links = [(rng.randint(0, 300), rng.randint(0, 300)) for _ in range(170)] + [(k, k + 1) for k in range(400, 460)]
    frame = spark.createDataFrame([*links, (None, 5)], "a long, b long")
    got = {r.node: r.component for r in connected_components(frame).collect()}
    expected = groups_of({n for link in links for n in link}, links)
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert got == {n: c for n, c in expected.items() if n in linked}


def test_measures_follow_their_definitions(odd):
    rows = {r.doc_id: r for r in quality_rules.assess(odd.docs).collect()}
    for doc_id, text in enumerate(odd.texts):
        words, row = WORDS.findall(text or ""), rows[doc_id]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)] if len(words) < 1000 else [words[:5]] * 99
        again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        assert row.n_words == len(words)
        assert row.word_chars == sum(map(len, words))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert row.n_repeat_words == (len(again) if len(words) < 1000 else len(words))
        assert row.base_failed == (len(words) < 10 or 100 * row.n_repeat_words > 20 * len(words))
        assert row.kept in (True, False)


def test_repeated_windows_and_lines_are_counted():
    text = "a b c d e f\nx y\na b c d e g\nx y\n\n"
    n_words, _, _, dup_lines, repeat_words, lines = quality_rules.measure(text)
    assert (n_words, dup_lines, repeat_words, lines) == (16, 1, 10, 4)


def test_documents_of_a_bad_host_are_rejected(spark):
    fine = " ".join(f"word{k}" for k in range(30))
    rows = [(i, fine, "good") for i in range(60)] + [(100 + i, "too short", "bad") for i in range(50)] + [(200, fine, "bad")]
    rows += [(300, fine, None), (301, fine, "small"), (302, "too short", "small")]
    result = quality_rules.assess(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    kept = {r.doc_id for r in result.where("kept").collect()}
    assert kept == {*range(60), 300, 301}


def brute_fingerprint(text):
    words = WORDS.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_follow_their_definition(odd):
    for text in odd.texts[:-1]:
        assert simhash_dedup.fingerprint(text) == brute_fingerprint(text)


@pytest.mark.parametrize("block", [1024, 3])
def test_linked_fingerprints_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(simhash_dedup, "BLOCK", block)
    rng = random.Random(4)
    prints = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(240):
        flipped = rng.choice(prints)
        for bit in rng.sample(range(64), rng.randint(1, 4)):
            flipped ^= 1 << bit
        prints.append(flipped)
    signed = [p - (p >> 63 << 64) for p in prints]
    links = simhash_dedup.similar_fingerprints(spark.createDataFrame([(p,) for p in signed], "simhash long"))
    found = [(r.a, r.b) for r in links.collect()]
    close = [(a, b) for a, b in combinations(set(signed), 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3]
    assert groups_of(set(signed), found) == groups_of(set(signed), close)


def test_near_duplicates_cover_every_row(odd):
    rows = {r.doc_id: r for r in simhash_dedup.near_duplicates(odd.docs).collect()}
    assert len(rows) == len(odd.texts) + 1
    assert [rows[k].component_id for k in (0, 1, 2)] == [0, 0, 0]
    assert rows[6].component_id == 5
    assert simhash_dedup.keep_first_of_group(odd.docs).count() == len(odd.texts) + 1 - 3


def random_line(rng, size):
    return "".join(rng.choice("abcdé漢 ") for _ in range(size)).strip().ljust(line_dedup.MIN_CHARS, "x")


def test_close_lines_match_all_pairs(spark):
    rng = random.Random(5)
    lines = [random_line(rng, rng.randint(16, 40)) for _ in range(40)]
    for _ in range(160):
        line = list(rng.choice(lines))
        for _ in range(rng.randint(1, 3)):
            at, what = rng.randrange(len(line)), rng.choice("aid")
            line[at : at + (what != "i")] = [] if what == "d" else [rng.choice("xyz")]
        lines.append("".join(line))
    lines = [x for x in lines if len(x) >= line_dedup.MIN_CHARS]
    frame = spark.createDataFrame([(x,) for x in lines], "line string").selectExpr("line", "xxhash64(line) line_id")
    ids = {r.line: r.line_id for r in frame.collect()}
    got = {(r.a, r.b) for r in line_dedup.similar_lines(frame).collect()}
    pairs = [(x, y) for x, y in combinations(ids, 2) if edits(x, y) <= line_dedup.EDITS]
    assert got == {(min(ids[x], ids[y]), max(ids[x], ids[y])) for x, y in pairs}
    assert len(pairs) > 50


def test_long_lines_may_differ_in_more_words(spark):
    rng = random.Random(10)
    lines = [[rng.choice(["of", "the", "and", f"word{rng.randint(0, 99)}"]) for _ in range(n)] for n in (14, 25, 39, 41, 60, 90)]
    lines.append(list("漢字仮名交文章例" * 9))
    for _ in range(60):
        line = rng.choice(lines[:7]).copy()
        for k in range(rng.randint(1, len(line) // 8)):
            at, what = rng.randrange(len(line)), rng.choice("aaid")
            line[at : at + (what != "i")] = [] if what == "d" else ["新" if "漢" in line else f"new{k}"]
        lines.append(line)
    words = {("" if "漢" in line else " ").join(line): line for line in lines}
    frame = spark.createDataFrame([(x,) for x in words], "line string").selectExpr("line", "xxhash64(line) line_id")
    ids = {r.line: r.line_id for r in frame.collect()}

    def close(x, y):
        allowed = min(len(words[z]) // 10 if len(z) >= 60 else 0 for z in (x, y))
        changed = edits(words[x], words[y])
        return changed <= allowed or changed <= 2 * line_dedup.EDITS and edits(x, y) <= line_dedup.EDITS

    pairs = {tuple(sorted((ids[x], ids[y]))) for x, y in combinations(words, 2) if close(x, y)}
    assert {(r.a, r.b) for r in line_dedup.similar_lines(frame).collect()} == pairs
    assert len(pairs) > 50
    low = groups_of(ids.values(), pairs)
    linked = {x for pair in pairs for x in pair}
    assert {r.node: r.component for r in line_dedup.line_groups(frame).collect()} == {x: low[x] for x in linked}


def test_repeated_lines_stay_once(documents):
    line = "this line stands in several documents"
    texts = [f"own words of the first one\n{line}\nshort", f"{line}.\nshort\n\nown words of another text", None, "", line, line]
    docs = documents([*enumerate(texts), (None, line)])
    got = {r.doc_id: r for r in line_dedup.without_repeated_lines(docs).collect()}
    assert got[None].text == line  # a null id comes first
    assert got[0].text == "own words of the first one\nshort"
    assert got[1].text == "short\n\nown words of another text"
    assert [got[k].text for k in (2, 3, 4, 5)] == [None, "", "", ""]
    assert [got[k].n_removed_lines for k in (0, 1, 2, 4)] == [1, 1, 0, 1]
    assert line_dedup.without_repeated_lines(docs.limit(0)).count() == 0


def test_short_lines_go_if_many_documents_have_them(documents):
    texts = [f"own words of text number {k} {'abcdefgh'[k] * 9}\nShare it\n\n---" for k in range(line_dedup.SHORT_LINE_DOCS)]
    texts[0] += "\nYes.\nYes." * line_dedup.SHORT_LINE_DOCS
    texts[1] += "\nYes.\nShare it"
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(documents(texts)).collect()}
    assert got[0] == texts[0]
    assert got[1] == texts[1].replace("Share it\n", "", 1).removesuffix("\nShare it")
    assert all(got[k] == texts[k].replace("Share it\n", "") for k in range(2, len(texts)))


def passage(rng, size):
    return [f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.randint(0, 60)}" for _ in range(size)]


def test_exact_and_edited_items_are_found(spark, documents):
    rng = random.Random(6)
    items = [passage(rng, 40) for _ in range(5)]
    edited = items[1].copy()
    edited[7], edited[20] = "changed", "words"
    del edited[30]
    edited.insert(12, "added")
    texts = [
        " ".join(passage(rng, 100) + items[0] + passage(rng, 100)),
        " ".join(passage(rng, 50) + edited).upper().replace(" ", ",\n"),
        " ".join(passage(rng, 300)),
        " ".join(passage(rng, 100) + items[2][:12] + passage(rng, 100)),
        None,
        "",
    ]
    benchmark = spark.createDataFrame(
        [*((i, " ".join(words)) for i, words in enumerate(items)), (7, None), (8, ""), (9, "ab"), (10, " ".join(items[0]))],
        "item_id long, text string",
    )
    found = {r.doc_id: r.matches for r in decontamination.with_matches(documents(texts), benchmark).collect()}
    assert [(m.item_id, m.similarity, m.first_word, m.last_word) for m in found[0]] == [(0, 1, 100, 139), (10, 1, 100, 139)]
    assert [m.item_id for m in found[1]] == [1]
    assert 0.75 < found[1][0].similarity < 0.95
    assert [found[k] for k in (2, 3, 4, 5)] == [[]] * 4
    assert decontamination.with_matches(documents(texts), benchmark.limit(0)).where("size(matches) > 0").count() == 0


@pytest.mark.parametrize("intact", [True, False])
def test_copies_with_evenly_spread_edits_are_found(spark, documents, intact):
    rng = random.Random(8)
    item = passage(rng, 40)
    changed = [f"other{k}" if k % 5 == 4 else word for k, word in enumerate(item)]
    short = passage(rng, 5)
    texts = [
        " ".join(passage(rng, 60) + changed + passage(rng, 60)),
        " ".join([*passage(rng, 60), *short[:2], "other", *short[3:], *passage(rng, 60)]),
        " ".join(item) if intact else "",
    ]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(short))], "item_id long, text string")
    found = {r.doc_id: r.matches for r in decontamination.with_matches(documents(texts), benchmark).collect()}
    # The last changed word is the item's last one, which the alignment leaves out at no cost.
    assert [(m.item_id, m.similarity, m.first_word, m.last_word) for m in found[0]] == [(1, 25 / 40, 60, 98)]
    assert [(m.item_id, m.similarity) for m in found[1]] == [(2, 3 / 5)]
    assert [m.item_id for m in found[2]] == [1] * intact


def test_seeds_lose_no_copy():
    rng = random.Random(9)
    for _ in range(3000):
        size, least = rng.randint(5, 30), rng.choice([0.5, 0.6, 0.8])
        words = [b"w%d" % k for k in range(size)]
        copy = words.copy()
        for k in range(rng.randint(0, size // 2)):
            at, what = rng.randrange(len(copy)), rng.choice("aaid")
            copy[at : at + (what == "i")] = [] if what == "d" else [b"x%d" % k]
        items = [decontamination.Item(1, words)]
        numbers = {word: k for k, word in enumerate(words)}
        score, *_ = decontamination.align(np.arange(size), np.array([numbers.get(w, -1) for w in copy]))
        found = decontamination.find_items(copy, items, decontamination.seeds_of(items, least), least)
        assert bool(found) == (score >= least * size)


def test_benchmark_is_searched_in_blocks(spark, documents, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_ITEMS", 2)
    rng = random.Random(7)
    items = [" ".join(passage(rng, 20)) for _ in range(5)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.with_matches(documents(["\n".join(items)]), benchmark, keep=["doc_id"]).first()
    assert [m.item_id for m in found.matches] == [0, 1, 2, 3, 4]


def test_one_block_of_the_benchmark_is_held(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_ITEMS", 2)
    benchmark = spark.createDataFrame([(k, f"item number {k} of the table") for k in range(5)], "item_id long, text string")
    blocks = decontamination.read_items(benchmark, "item_id", "text", 5)
    first = weakref.ref(next(blocks)[0])
    assert [item.item_id for item in next(blocks)] == [2, 3]
    assert first() is None
    assert [[item.item_id for item in block] for block in blocks] == [[4]]


@pytest.mark.parametrize("n", [1, 2, 4, 7, 12])
def test_codewords_differ(n):
    codes = language_id.code_words(n)
    assert len({tuple(c) for c in codes}) == n
    assert set(codes.ravel()) <= {-1, 1}


def test_languages_of_held_out_texts(spark):
    alphabets = {"aa": "abcde", "bb": "cdefg", "cc": "äöüab", "dd": "漢字仮名"}
    rng = random.Random(8)

    def text(letters):
        return " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(40))

    rows = [(text(letters), name) for name, letters in alphabets.items() for _ in range(30)] + [(text("xyz"), None), (None, "aa")]
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"))
    assert model.languages == tuple(alphabets)
    held_out = [(text(letters), name) for name, letters in alphabets.items() for _ in range(20)]
    frame = spark.createDataFrame(held_out + [(None, "und"), ("", "und"), ("12 !?", "und")], "text string, expected string")
    got = language_id.identify(frame, model).collect()
    assert sum(r.lang_pred == r.expected for r in got) >= 0.97 * len(got)
    assert all(0 <= r.score <= 1 for r in got)
    nothing = language_id.train(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in language_id.identify(frame, nothing).collect()} == {"und"}
