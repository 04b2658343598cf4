"""The corpus pipeline from end to end. Texts, copies and the password are made up for the test."""

import random

import corpus_pipeline

SYLLABLES = ["the", "ing", "tion", "er", "and", "sh", "ou", "ble"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, `group` string, row long, simhash string, size int"
PASSWORD = "Zk9QpL7xW2mVbR8sN"


def words(rng, n):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n))


def write(spark, folder, docs, labels, benchmark):
    for name, rows, schema in [("documents", docs, SCHEMA), ("labels", labels, "doc_id long, quality int, toxic int"),
                               ("benchmark", benchmark, "item_id long, text string")]:
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_every_stage_takes_effect(spark, tmp_path, monkeypatch):
    rng = random.Random(8)
    texts = {i: words(rng, rng.randint(60, 200)) for i in range(160)}
    bad = set(range(0, 160, 4))
    texts |= {i: texts[i].upper() for i in bad}
    item = words(rng, 25)
    texts[1001] = texts[1].replace(" ", "\n")  # the words of another document
    texts[1002] = f"{words(rng, 80)} {item[:40]}x{item[41:]} {words(rng, 80)}"  # a benchmark item with one edit
    texts[1003] = f"{words(rng, 80)} password = {PASSWORD} {words(rng, 80)}"
    texts[1005] = words(rng, 60_000)
    odd = [(None, None), (2001, None), (2002, ""), (2003, " \n"), (2004, texts[5]), (2004, texts[5])]
    docs = [(i, text, "en", ["a", "b", None][(i or 0) % 3], None, "g", 1, "s", 2) for i, text in [*texts.items(), *odd]]
    labels = [(i, int(i not in bad), 0) for i in range(160)] + [(None, 1, None), (2001, None, None)]
    write(spark, tmp_path, docs, labels, [(1, item), (2, None), (None, "")])

    results, store = {}, corpus_pipeline.stored
    monkeypatch.setattr(corpus_pipeline, "stored", lambda df, label: results.setdefault(label, store(df, label)))
    mix = corpus_pipeline.run(spark, str(tmp_path)).collect()

    kept = {name: results[f"corpus-{name}"] for name, _ in corpus_pipeline.STAGES}
    assert all(kept[name].columns == spark.read.parquet(f"{tmp_path}/documents.parquet").columns for name in list(kept)[:-1])
    ids = {name: [r.doc_id for r in kept[name].select("doc_id").collect()] for name in kept}
    good = set(texts) - bad
    assert good <= set(ids["quality"]) and not bad & set(ids["quality"])
    assert [i for i in sorted(x for x in ids["near_duplicates"] if x is not None) if i < 2000] == sorted(good - {1001})
    assert 2004 not in ids["near_duplicates"]
    assert set(ids["near_duplicates"]) - set(ids["decontamination"]) == {1002}
    clean = {r.doc_id: r.text for r in kept["secrets"].collect()}
    assert sorted(clean, key=str) == sorted(ids["decontamination"], key=str)
    assert PASSWORD not in clean[1003] and all(clean[i] == texts[i] for i in good - {1001, 1002, 1003})
    assert mix and {r.doc_id for r in mix} <= set(clean) and all(r.text in clean[r.doc_id] for r in mix)


def test_empty_tables(spark, tmp_path):
    write(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
