"""Token counts against the tokenizer library."""

import os
import random

from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from reelstats.llm.tokens import (MODEL, PrefixCounts, document_tokens, fitting_length, prefix_token_counts,
                                  read_model, token_count, truncated_count)

LIBRARY = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
TEXTS = ["", " ", "   ", "a  b\n c <s> é　ﬁ   ", "\n\n x", "aaaa aaaaaaaa", "日本語 テキスト ▁ x▁y🙂", "</s> <0x0A> \t\r\n 12345",
         "Tokenization's end, isn't it?  Über-größe l'été"]


def invented(rng):
    return "".join(rng.choices(["the", "ing", "tion", "er", " ", "  ", "\n", "é", "ß", "x1", ",", "▁", "🙂", "A"], k=rng.randint(0, 80)))


def test_every_prefix_has_the_count_of_the_library():
    counts, rng = PrefixCounts(read_model()), random.Random(3)
    for text in TEXTS + [invented(rng) for _ in range(150)]:
        assert counts.at_prefixes(text) == [len(LIBRARY.encode(text[:i])) for i in range(len(text) + 1)], text


def test_whole_texts(spark):
    rng = random.Random(4)
    texts = [None, *TEXTS, "long " * 60_000, "x" * 30_000] + [invented(rng) for _ in range(200)]
    got = spark.createDataFrame([(t,) for t in texts], "text string").select("text", token_count(F.col("text"), read_model()).alias("n")).collect()
    assert len(got) == len(texts)
    assert all(row.n == len(LIBRARY.encode(row.text or "")) for row in got)


def test_budgets_and_cuts_come_from_stored_counts(spark, tmp_path):
    rng = random.Random(6)
    texts = [None, *TEXTS, "long " * 20_000] + [invented(rng) for _ in range(60)]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    rows.select("id", prefix_token_counts(F.col("text"), read_model()).alias("counts")).write.parquet(f"{tmp_path}/counts")
    stored = spark.read.parquet(f"{tmp_path}/counts")  # holds no text that could be encoded again
    asked = stored.select("id", "counts", *[fitting_length(F.col("counts"), n).alias(f"fit{n}") for n in (0, 7, 10**6)],
                          fitting_length(F.col("counts"), F.col("id") - 2).alias("own"),
                          *[truncated_count(F.col("counts"), n).alias(f"cut{n}") for n in (0, 9, 10**6)],
                          fitting_length(F.col("counts"), F.lit(None).cast("int")).alias("none"),
                          truncated_count(F.col("counts"), -1).alias("negative")).collect()
    assert len(asked) == len(texts)
    for row in asked:
        text = texts[row.id] or ""
        assert len(row["counts"]) == len(text) + 1
        short = [len(LIBRARY.encode(text[:i])) for i in range(min(len(text), 400) + 1)]
        longest = lambda budget: max(i for i, n in enumerate(short) if n <= max(budget, 0))
        assert (row.fit0, row.fit7, row.own) == (longest(0), longest(7), longest(row.id - 2)), text
        assert (row.cut0, row.cut9, row.cut1000000) == (0, short[min(9, len(text))], len(LIBRARY.encode(text)))
        assert (row.fit1000000, row.none, row.negative) == (len(text), None, 0)


def test_document_table(spark, tmp_path):
    rows = [(1, None), (None, "é"), (2, "word " * 5000), (2, "word " * 5000)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = document_tokens(spark, str(tmp_path)).collect()
    expected = [(i, len((t or "").encode()), n := len(LIBRARY.encode(t or "")), n > 4096) for i, t in rows]
    key = lambda r: (r[0] or 0, r[1])
    assert sorted(map(tuple, got), key=key) == sorted(expected, key=key)
