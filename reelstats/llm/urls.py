"""Allow or block URLs, by given rules and by what those rules have in common.

Given rules name a host and the start of a path. The URLs that they decide are
the labelled examples for the others: FP-growth mines combinations of URL parts
that go with a verdict, and the surest combination found in a URL decides it.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: Verdict, host and start of the path.
RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
         ("block", "net", "/es/"), ("block", "net", "/fr/")]
ALLOW = "allow"
REST = r"(?s)^.*?://(.*)$"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case, and path; both are empty for null and without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, REST, 1), F.lit(""))
    return (F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), CAPITALS, CAPITALS.lower()),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def given_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """``rule, verdict`` of the longest rule that fits, or null."""
    longest = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    return F.coalesce(*[F.when(((host == name) | host.endswith("." + name)) & path.startswith(start),
                               F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")))
                        for verdict, name, start in longest])


def parts(url: Column, host: Column, path: Column) -> Column:
    """All that may speak for a verdict, each once and with its role.

    These are the scheme, every name in the host, every segment of the path, the
    ending of the path and the name of every query parameter.
    """
    asked = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    found = {
        "scheme": F.array(F.lower(F.regexp_extract(url, "^([A-Za-z]+)://", 1))), "host": F.split(host, r"\."),
        "path": F.split(path, "/"), "ending": F.array(F.regexp_extract(path, r"\.([A-Za-z0-9]+)$", 1)),
        "asks": F.transform(F.split(asked, "&"), lambda x: F.substring_index(x, "=", 1)),
    }

    def named(role: str, values: Column) -> Column:
        return F.transform(F.filter(values, lambda x: x != ""), lambda x: F.concat(F.lit(role + "="), x))

    return F.array_distinct(F.concat(*[named(role, values) for role, values in found.items()]))


@dataclass(frozen=True)
class Rule:
    """``confidence`` is the share of the examples with these parts that have the verdict, ``support`` the
    share of the verdict's examples that have these parts."""

    parts: frozenset[str]
    verdict: str
    confidence: float
    support: float

    def order(self) -> tuple:
        """The surest first, then the most frequent, the shortest and the first by name."""
        return -self.confidence, -self.support, len(self.parts), sorted(self.parts), self.verdict


class Index:
    """Finds the combinations whose parts are all in a URL. Each is listed under its least common part."""

    def __init__(self, combinations: list[frozenset[str]]):
        common = Counter(part for parts in combinations for part in parts)
        self.under: dict[str, list[tuple[int, frozenset[str]]]] = defaultdict(list)
        for number, parts in enumerate(combinations):
            self.under[min(parts, key=lambda x: (common[x], x))].append((number, parts))

    def whole(self, own: Iterable[str]) -> list[int]:
        own = frozenset(own)
        return [number for part in own for number, parts in self.under.get(part, ()) if parts <= own]


def telling_parts(examples: DataFrame, enough: dict[str, int]) -> list[str]:
    """Parts that ``enough`` examples of some verdict have, for mining.

    Parts that every example has are left out, and of parts that always occur
    together one is kept: they can't tell examples apart, and would only multiply
    the combinations. At most the mean number of parts in a URL, divided by the
    least support, are left, whatever the number of URLs.
    """
    total = examples.count()
    row = F.xxhash64("parts").cast("decimal(20,0)")
    counts = (examples.select("verdict", row.alias("row"), F.explode("parts").alias("part")).groupBy("part")
              .agg(F.count("*").alias("n"), F.sum("row").alias("rows"),
                   *[F.count_if(F.col("verdict") == v).alias(f"n{i}") for i, v in enumerate(enough)]))
    often = " or ".join(f"n{i} >= {least}" for i, least in enumerate(enough.values()))
    kept = counts.filter(often).filter(F.col("n") < total).groupBy("n", "rows").agg(F.min("part").alias("part"))
    return sorted(r.part for r in kept.collect())


def tally(examples: DataFrame, combinations: list[frozenset[str]]) -> dict[int, Counter]:
    """How many ``examples(parts, verdict)`` of each verdict have each combination, by its number."""
    index = Index(combinations)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for batch in batches:
            for own, verdict, n in zip(batch["parts"], batch["verdict"], batch["n"], strict=True):
                for number in index.whole(own):
                    found[number, verdict] += n
        yield pd.DataFrame([(*key, n) for key, n in found.items()], columns=["number", "verdict", "n"])

    alike = examples.groupBy("parts", "verdict").agg(F.count("*").alias("n"))
    counts: dict[int, Counter] = defaultdict(Counter)
    for r in alike.mapInPandas(count, "number int, verdict string, n long").groupBy("number", "verdict").agg(F.sum("n")).collect():
        counts[r[0]][r[1]] = r[2]
    return counts


def mine(examples: DataFrame, support: float = 0.01, least: int = 5, confidence: float = 0.8) -> list[Rule]:
    """Combinations of ``parts`` that go with a ``verdict``, the surest first.

    A combination must occur in the share ``support`` of the examples of its own
    verdict, so that a rare verdict gets rules too, and in ``least`` of them. It
    is left out if some of its parts alone are as sure.
    """
    sizes = {r.verdict: r["count"] for r in examples.groupBy("verdict").count().orderBy("verdict").collect()}
    if not sizes:
        return []
    enough = {verdict: max(least, math.ceil(support * n)) for verdict, n in sizes.items()}
    telling = telling_parts(examples, enough)
    known = examples.select(F.filter("parts", lambda x: x.isin(telling)).alias("parts"), "verdict")
    frequent = set()
    for verdict, n in sizes.items():
        if enough[verdict] <= n:
            own = known.filter(F.col("verdict") == verdict)
            model = FPGrowth(itemsCol="parts", minSupport=(enough[verdict] - 0.5) / n).fit(own)
            frequent.update((verdict, frozenset(r["items"])) for r in model.freqItemsets.select("items").collect())
    combinations = sorted({parts for _, parts in frequent}, key=lambda x: (len(x), sorted(x)))
    counts = tally(known, combinations) if combinations else {}
    rules: dict[frozenset[str], Rule] = {}
    surest: dict[tuple[str, frozenset[str]], float] = {}
    for number, parts in enumerate(combinations):
        for verdict in sizes:
            sure = counts[number][verdict] / counts[number].total()
            below = max((surest.get((verdict, parts - {x}), 0.0) for x in parts), default=0.0)
            surest[verdict, parts] = max(sure, below)
            if (verdict, parts) in frequent and sure >= confidence and sure > below:
                rules[parts] = Rule(parts, verdict, sure, counts[number][verdict] / sizes[verdict])
    return sorted(rules.values(), key=Rule.order)


def mined_verdict(found: Column, rules: list[Rule]) -> Column:
    """Verdict of the first rule whose parts are all there; ``allow`` if there is none."""
    index = Index([rule.parts for rule in rules])

    @F.pandas_udf("string")
    def of(column: pd.Series) -> pd.Series:
        first = (min(index.whole(own), default=None) for own in column)
        return pd.Series([ALLOW if number is None else rules[number].verdict for number in first], dtype=object)

    return of(found)


def judged(pages: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each row of ``pages(page_id, url)``.

    Null URLs and those without ``://`` have an empty host and path, and no given
    rule. Repeated rows are judged each, and alike. Equally sure combinations are
    taken in the order of :meth:`Rule.order`. Without examples, and in an empty
    table, nothing is mined, and ``allow`` is the verdict where no rule fits.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rows = rows.withColumn("given", given_rule(F.col("host"), F.col("path"), rules)).select(
        "page_id", "host", "path", "given.rule", F.col("given.verdict").alias("verdict"),
        parts(F.coalesce("url", F.lit("")), F.col("host"), F.col("path")).alias("parts"))
    mined = mine(rows.filter("verdict is not null").select("parts", "verdict"))
    return rows.select("page_id", "host", "path", "rule", F.coalesce("verdict", mined_verdict(F.col("parts"), mined)).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every page: ``page_id, host, path, rule, verdict``."""
    return judged(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url"), RULES)
