"""Token counts of texts and of all their prefixes.

For a SentencePiece BPE model, the tokens of a prefix follow from those of
shorter prefixes: its last token is the one that both ends there and stands
unmerged next to the last token before it. One pass over a text therefore gives
the exact count at every prefix. Once these counts are stored, questions such as
"how much of this text fits into 4,096 tokens" are answered from them alone:

    counts = docs.select("doc_id", prefix_token_counts(docs.text, read_model()).alias("counts"))
    counts.write.parquet(path)
    spark.read.parquet(path).select("doc_id", fitting_length(F.col("counts"), 4096))
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from sentencepiece import SentencePieceProcessor

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
#: Spaces or a line break, and what follows: no token of the model spans two of these.
SEGMENT = re.compile(r" +[^ \n]*|\n[^ \n]*")
#: Segments, and pairs of tokens, that each worker remembers.
REMEMBERED = 1_000_000


def segments(text: str) -> list[str]:
    """A text with the space that the model puts in front, cut where no token can span.

    The space that starts a segment is left out; a line break stays.
    """
    text = text.replace(SPACE, " ")
    if "  " in text or text[:1] == " ":
        return [x.removeprefix(" ") for x in SEGMENT.findall(" " + text)]
    return text.replace("\n", " \n").split(" ")


class PrefixCounts:
    """Counts tokens at every prefix of a text as the given model's encoder would.

    Only for BPE models that leave texts as they are, put a space in front, fall
    back to bytes, and have no token with a space after another character; other
    models raise ``ValueError``.
    """

    def __init__(self, model: bytes):
        self.encoder = SentencePieceProcessor(model_proto=model)
        ids = range(self.encoder.get_piece_size())
        whole = [i for i in ids if not (self.encoder.is_control(i) or self.encoder.is_byte(i)
                                        or self.encoder.is_unknown(i) or self.encoder.is_unused(i))]
        pieces = [self.encoder.id_to_piece(i) for i in whole]
        if (any(re.search(f"[^{SPACE}]{SPACE}|[ \n]", piece) for piece in pieces)
                or self.encoder.encode(" ﬁ  a \n", out_type=str) != self.encoder.encode(" ﬁ  a", out_type=str)
                + [SPACE, "<0x0A>"] or self.encoder.encode("a", out_type=str) != [SPACE + "a"]):
            raise ValueError("the model changes texts or has tokens across words")
        # A token that its own text does not lead to never occurs.
        self.pieces = {piece for piece in pieces if self._encode(piece) == [piece]}
        self.longest = max(map(len, self.pieces))
        self.adjacent: dict[tuple[str, str], bool] = {}
        self.totals: dict[str, int] = {}

    def _encode(self, text: str) -> list[str]:
        """Tokens of a text that follows a line break, so without the space put in front."""
        return self.encoder.encode("\n" + text.replace(SPACE, " "), out_type=str)[2:]

    def _unmerged(self, left: str, right: str) -> bool:
        known = self.adjacent.get((left, right))
        if known is None:
            if len(self.adjacent) >= REMEMBERED:
                self.adjacent.clear()
            known = self.adjacent[left, right] = self._encode(left + right) == [left, right]
        return known

    def _extend(self, text: str, count: list[int], last: list[str]) -> None:
        """Carry the counts and last tokens of a text's first prefixes on to its end."""
        pieces, unmerged = self.pieces, self._unmerged
        for end in range(len(count), len(text) + 1):
            for start in range(max(0, end - self.longest), end):
                token = text[start:end]
                if token in pieces and (not last[start] or unmerged(last[start], token)):
                    count.append(count[start] + 1)
                    last.append(token)
                    break
            else:  # a character outside the vocabulary becomes its bytes and merges with nothing
                count.append(count[-1] + len(text[end - 1].encode()))
                last.append("")

    def _learn(self, new: set[str]) -> None:
        """Work out the totals of segments; in sorted order they share most prefixes."""
        if len(self.totals) > REMEMBERED:
            self.totals.clear()
        before, count, last = "", [0], [""]
        for segment in sorted(new - self.totals.keys()):
            text = segment if segment[:1] == "\n" else SPACE + segment.replace(" ", SPACE)
            same = next((i for i, (x, y) in enumerate(zip(before, text, strict=False)) if x != y),
                        min(len(before), len(text)))
            del count[same + 1:], last[same + 1:]
            self._extend(text, count, last)
            self.totals[segment], before = count[-1], text

    def totals_of(self, texts: list[str | None], characters: int = 4_000_000) -> Iterator[int]:
        """Number of tokens of each whole text; null counts as empty."""
        at = 0
        while at < len(texts):
            new, size, end = set(), 0, at
            while end < len(texts) and size < characters:
                new.update(segments(texts[end] or ""))
                size += len(texts[end] or "")
                end += 1
            self._learn(new)
            for text in texts[at:end]:
                yield sum(map(self.totals.__getitem__, segments(text))) if text else 0
            at = end

    def at_prefixes(self, text: str | None) -> list[int]:
        """Token counts of ``text[:0]``, ``text[:1]`` and so on to the whole text."""
        counts = [0]
        for segment in segments(text) if text else []:
            count, last = [0], [""]
            self._extend(segment if segment[:1] == "\n" else SPACE + segment.replace(" ", SPACE), count, last)
            before = counts[-1]
            counts.extend(before + n for n in count[1:])
        return [0, *counts[2:]]  # the count after the space put in front belongs to no prefix


@lru_cache(maxsize=2)
def counter(model: bytes) -> PrefixCounts:
    """One counter for each model and worker process."""
    return PrefixCounts(model)


def read_model(path: str | None = None) -> bytes:
    """The model file, by default the BPE model in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return file.read()


def _over_texts(text: Column, model: bytes, kind: str, answer: Callable) -> Column:
    @F.pandas_udf(kind)
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = counter(model)
        for batch in texts:
            yield pd.Series(list(answer(counts, batch.tolist())), dtype=object if "array" in kind else "int64")

    return of(text)


def token_count(text: Column, model: bytes) -> Column:
    """Number of tokens of each text, without begin or end tokens; null counts as empty."""
    return _over_texts(text, model, "long", PrefixCounts.totals_of)


def prefix_token_counts(text: Column, model: bytes) -> Column:
    """Array of the token counts of all prefixes, from the empty one to the whole text."""
    return _over_texts(text, model, "array<int>", lambda counts, texts: map(counts.at_prefixes, texts))


def fitting_length(counts: Column, budget: Column | int) -> Column:
    """Characters of the longest prefix that has at most ``budget`` tokens.

    ``counts`` are stored :func:`prefix_token_counts`, so neither the text nor the
    model is needed. A longer prefix can have fewer tokens, so all are looked at.
    A negative budget counts as zero, a null one gives null.
    """
    most = F.lit(budget) if isinstance(budget, int) else budget
    fits = F.transform(counts, lambda n, at: F.when(n <= F.greatest(most, F.lit(0)), at))
    return F.when(most.isNotNull(), F.array_max(fits).cast("long"))


def truncated_count(counts: Column, characters: Column | int) -> Column:
    """Tokens of a text cut after so many ``characters``, from its stored :func:`prefix_token_counts`.

    Beyond the end of the text it is the count of the whole text; a negative
    length counts as zero, a null one gives null.
    """
    length = F.lit(characters) if isinstance(characters, int) else characters
    at = F.greatest(F.least(length, F.size(counts) - 1), F.lit(0)).cast("int")
    return F.when(length.isNotNull(), F.get(counts, at).cast("long"))


def document_tokens(spark: SparkSession, data_dir: str, limit: int = 4096) -> DataFrame:
    """Sizes of all documents: ``doc_id, n_bytes, n_tokens, over_limit``. Null texts count as empty."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          token_count(F.col("text"), read_model()).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
