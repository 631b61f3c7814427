"""Source mixing, filter interactions and periodic runs against brute force."""

import random
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from progress_analytics.llm import filter_audit, periodic_runs, source_mixing


def reshared(sizes, weights, max_repeats):
    """Targets by sharing out again and again what is above a cap."""
    total, caps, full = sum(sizes), [max_repeats * s for s in sizes], set()
    while True:
        rest = total - sum(caps[i] for i in full)
        free = sum(w for i, w in enumerate(weights) if i not in full)
        shares = [caps[i] if i in full else rest * w / free for i, w in enumerate(weights)]
        above = {i for i, share in enumerate(shares) if share > caps[i]}
        if not above:
            return shares
        full |= above


@pytest.mark.parametrize("seed", range(4))
def test_targets_stop_at_their_caps(spark, seed):
    rng = random.Random(seed)
    sizes = [rng.choice([0, 3, 40, 500, 6000]) + rng.randrange(9) for _ in range(9)]
    frame = spark.createDataFrame([(f"s{i}", s) for i, s in enumerate(sizes[:-1])] + [(None, sizes[-1])], "source string, source_size long")
    rows = source_mixing.source_targets(frame, (5, 2, 1), 3).collect()
    got = {r["source"]: r["target"] for r in rows}
    expected = reshared(sizes, [(5, 2, 1)[i % 3] for i in range(9)], 3)
    assert [got[f"s{i}"] for i in range(8)] + [got[None]] == pytest.approx(expected)


def test_mix_keeps_targets_and_prefers_long_documents(spark):
    rng = random.Random(1)
    rows = [(i, "big" if i % 3 else rng.choice(["a", "b", None]), rng.choice([9, 10, 300, 310]), "own") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, taken string")
    mixed = source_mixing.mix_sources(docs, (1, 3)).cache()
    assert mixed.columns == ["doc_id", "source", "size", "source_size", "target", "copies", "taken"]
    found = mixed.collect()
    assert len(found) == 6000 and all(r.taken == r.copies * r["size"] and 0 <= r.copies <= 3 for r in found)
    for source in ("a", "b", "big", None):
        mine = [r for r in found if r.source == source]
        assert sum(r["size"] for r in mine) == mine[0].source_size
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 155
    # Nine binary digits against four: long documents get 9/4 times the copies.
    mean = {k: sum(r.copies for r in found if r.source == "big" and (r["size"] > 99) == k) for k in (True, False)}
    count = {k: sum(1 for r in found if r.source == "big" and (r["size"] > 99) == k) for k in (True, False)}
    assert (mean[True] / count[True]) / (mean[False] / count[False]) == pytest.approx(9 / 4, rel=0.15)
    again = source_mixing.mix_sources(docs.orderBy(F.desc("size")), (1, 3))
    assert again.exceptAll(mixed).isEmpty()


def test_mix_of_odd_tables(spark, odd):
    sized = odd.docs.withColumn("size", source_mixing.count_words("text"))
    rows = source_mixing.mix_sources(sized.union(sized), (5, 2, 1)).collect()
    assert len(rows) == 2 * odd.docs.count()
    assert all(r.taken == 0 for r in rows if not (r.text or "").split())
    assert {r["size"] for r in rows if r.text is None} == {0}
    assert source_mixing.mix_sources(sized.limit(0), (5, 2, 1)).count() == 0
    empty = sized.where("text is null")
    assert [r.target for r in source_mixing.mix_sources(empty, (5, 2, 1)).collect()] == [0.0]


def test_filter_effects_match_a_replay(spark):
    rng = random.Random(2)
    texts = ["alpha", "beta X", "gamma # X", "delta #", "", None]
    rows = [(rng.randrange(60), rng.choice(texts), rng.choice(["en", "de", None])) for _ in range(150)] + [(None, "alpha", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    flags = spark.createDataFrame([(i, i % 2 == 0) for i in range(0, 60, 3)] + [(0, False)], "doc_id long, good boolean")
    text = F.coalesce("text", F.lit(""))
    counts = filter_audit.failure_counts(docs, [text.contains("#"), text.contains("X")], F.coalesce("lang", F.lit("")), flags)
    got = {(r.part, r.filter_order, r.step): r for r in filter_audit.order_effects(counts, "SXR", ["good"]).collect()}

    place = lambda i: float("inf") if i is None else i
    first = {}
    for i, t, _ in rows:
        first[t or ""] = min(first.get(t or "", float("inf")), place(i))
    fails = {"S": lambda r: "#" in (r[1] or ""), "X": lambda r: "X" in (r[1] or ""), "R": lambda r: place(r[0]) > first[r[1] or ""]}
    for part in ("en", "de", ""):
        mine = [r for r in rows if (r[2] or "") == part]
        removed_by = dict.fromkeys("SXR", 0)
        for order in permutations("SXR"):
            left = mine
            for step, name in enumerate(order, 1):
                out = [r for r in left if fails[name](r)]
                left = [r for r in left if not fails[name](r)]
                removed_by[name] += len(out)
                row = got[part, "".join(order), step]
                assert (row.kept, row.removed) == (len(left), len(out))
                assert row.redundant == sum(fails[name](r) for r in mine) - len(out)
                assert row.unique_fails == sum(fails[name](r) and sum(f(r) for f in fails.values()) == 1 for r in mine)
                assert row.good_lost == sum(r[0] is not None and r[0] % 6 == 0 for r in out)
        assert all(row.shapley == removed_by[row.filter_order[row.step - 1]] for key, row in got.items() if key[0] == part)
    assert len(got) == 3 * 18
    assert filter_audit.order_effects(counts.limit(0), "SXR", ["good"]).count() == 0


def runs_by_definition(words):
    found = set()
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            smaller = any(all(words[i] == words[i + q] for i in range(start, start + length - q)) for q in range(1, period))
            if length >= max(6, 4 * period) and not smaller:
                found.add((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_runs_match_their_definition():
    rng = random.Random(3)
    texts = []
    for _ in range(700):
        words = [rng.choice("abc"[: rng.randint(1, 3)]) for _ in range(rng.randrange(50))]
        unit = [rng.choice("ab") for _ in range(rng.randint(1, 12))]
        words += unit * rng.randint(1, 6) + unit[: rng.randrange(len(unit))]
        texts.append(" ".join(words + [rng.choice("abc") for _ in range(rng.randrange(9))]))
    got = periodic_runs.find_runs(texts)
    for text, runs, rest in zip(texts, got["runs"], got["collapsed"], strict=True):
        expected = runs_by_definition(text.split())
        assert [(r["start"], r["length"], r["period"]) for r in runs] == expected
        assert rest == collapsed(text.split(), expected)


def test_run_report_of_odd_texts(spark, odd):
    rows = periodic_runs.with_runs(odd.docs, keep=["doc_id", "kept"]).collect()
    runs = {r.doc_id: [tuple(x) for x in r.runs] for r in rows}
    assert runs.pop(9) == [(0, 30_000, 1)] and not any(runs.values())
    assert next(r.collapsed for r in rows if r.doc_id == 9) == "long"
    report = {r.doc_id: r for r in periodic_runs.run_report(odd.docs).collect()}
    assert (report[9].n_runs, report[9].start, report[9].length, report[9].period) == (1, 0, 30_000, 1)
    assert report[9].exponent_milli == 30_000_000
    assert report[0].n_runs == 0 and report[0].length is None
    assert report[0].runs_sha256 == report[1].collapsed_sha256  # of nothing
    assert periodic_runs.run_report(odd.docs.limit(0)).count() == 0
