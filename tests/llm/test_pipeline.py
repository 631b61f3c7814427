"""The corpus pipeline on a small made-up corpus with something for each stage to find."""

import random

import corpus_pipeline
from progress_analytics.plans.checkpoints import new_table_path


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(3, 9))) for _ in range(n))


def test_each_stage_does_its_work(spark):
    rng = random.Random(6)
    folder = new_table_path(spark)
    item = prose(rng, 30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    texts = {i: prose(rng, 120) for i in range(20)}
    texts[20] = "too short"
    shared = prose(rng, 60)
    texts[1] += "\n" + shared
    texts[2] += "\n" + shared
    words = texts[3].split()
    texts[21] = "\n".join(" ".join(words[i : i + 40]) for i in (0, 40, 80))  # the same words in other lines
    texts[22] = prose(rng, 50) + " " + item + " " + prose(rng, 50)
    rows = [(i, text, "en", f"host{i % 2}", len(text), "mine") for i, text in texts.items()]
    rows.append((4, prose(rng, 80), "en", "host0", 0, "mine"))  # an id that another document has
    schema = "doc_id long, text string, lang string, source string, n_chars long, kept string"
    docs, seen = spark.createDataFrame(rows, schema), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        docs.write.parquet(path := new_table_path(spark))
        docs = spark.read.parquet(path)
        seen[name] = docs.collect()
        if name != "sequence packing":
            assert docs.columns == schema.replace(",", "").split()[::2]
            assert {r.kept for r in seen[name]} == {"mine"}
    ids = {name: sorted(r.doc_id for r in rows) for name, rows in seen.items()}
    assert ids["quality rules"] == sorted([*range(20), 4, 21, 22])
    assert [r.doc_id for r in seen["line dedup"] if shared in r.text] == [1]
    assert ids["near-duplicates"] == sorted([*range(20), 4, 22])
    assert ids["benchmark decontamination"] == sorted([*range(20), 4])
    assert set(ids["sequence packing"]) == set(ids["benchmark decontamination"])
