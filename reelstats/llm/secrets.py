"""Secrets in texts: known forms, and strings that look random.

Known forms are assignments to names such as ``password``, access keys and long
hexadecimal strings. Other long strings are tested for randomness within the
encoding they appear to use. Everything is made of Spark's own expressions.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: Kind, pattern, least length and the group that must have it, in order of precedence.
FORMS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    ("access", r"AKIA[A-Z0-9]{14,}", 18, 0),
    ("hex", r"[0-9a-f]{16,}", 16, 0),
]
RANDOM = "random"
TOKEN = r"[A-Za-z0-9+/_-]{20,}"
#: Stretches of a token that keep to the signs of base64, or to those of base64url, by what they were cut at.
STRETCHES = {" cut at _-": r"[A-Za-z0-9+/]{20,}", " cut at +/": r"[A-Za-z0-9_-]{20,}"}
DIGITS, CAPITALS = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Encodings, tried in this order: name, pattern and alphabet in the order of its values.
ENCODINGS = [
    ("hex", "^[0-9A-F]+$", DIGITS + "ABCDEF"),
    ("base32", "^[A-Z2-7]+$", CAPITALS + "234567"),
    ("base64", "^[A-Za-z0-9+/]+$", CAPITALS + CAPITALS.lower() + DIGITS + "+/"),
    ("base64url", "^[A-Za-z0-9_-]+$", CAPITALS + CAPITALS.lower() + DIGITS + "-_"),
]
BINS = 40
GROUP = 64
SPAN = "struct<kind:int,name:string,start:int,end:int>"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _groups(items: Column) -> Column:
    """An array cut into arrays of at most ``GROUP`` items, so that results can grow without being copied for each item."""
    return _with(items, lambda x: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(x) - 1) / GROUP).cast("int")), lambda n: F.slice(x, n * GROUP + 1, GROUP)))


def located(text: Column, pattern: str) -> Column:
    """Every match of a pattern, from the left and without overlaps: ``start, end, token`` in code points."""
    kind = "array<struct<start:int,end:int,token:string>>"
    none = F.array().cast(kind)

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["0"])
        end = begin + F.length(part["1"])
        more = F.struct(end.alias("at"), F.concat(state["found"], F.array(F.struct(
            begin.alias("start"), end.alias("end"), part["1"].alias("token")))).alias("found"))
        return F.when(part["1"].isNull(), state).otherwise(more)  # no match follows the last part

    def group(state: Column, parts: Column) -> Column:
        return F.aggregate(parts, F.struct(state["at"].alias("at"), none.alias("found")), step, lambda done: F.struct(
            done["at"].alias("at"), F.concat(state["found"], F.array(done["found"])).alias("found")))

    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("0"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("1"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{kind}>").alias("found"))
    found = F.flatten(F.aggregate(_groups(pairs), start, group, lambda state: state["found"]))
    return F.when(text.rlike(pattern), found).otherwise(none)


def known_secrets(text: Column) -> Column:
    """Spans of all known forms, by start and then by precedence."""
    spans = []
    for order, (name, pattern, least, group) in enumerate(FORMS):
        found = located(text, pattern)
        if group:
            found = _long_enough(found, pattern, group, least)
        spans.append(_spans(found, order, name))
    return _by_start(F.concat(*spans))


def _long_enough(found: Column, pattern: str, group: int, least: int) -> Column:
    return F.filter(found, lambda x: F.length(F.regexp_extract(x["token"], pattern, group)) >= least)


def _spans(found: Column, order: int, name: str) -> Column:
    return F.transform(found, lambda x: F.struct(F.lit(order).alias("kind"), F.lit(name).alias("name"),
                                                 x["start"].alias("start"), x["end"].alias("end")))


def _by_start(spans: Column) -> Column:
    ordered = F.array_sort(F.transform(spans, lambda x: F.struct(x["start"], x["kind"], x["end"], x["name"])))
    return F.transform(ordered, lambda x: F.struct(x["kind"].alias("kind"), x["name"].alias("name"),
                                                   x["start"].alias("start"), x["end"].alias("end"))).cast(f"array<{SPAN}>")


def _above(z: Column) -> Column:
    """Chance that a standard normal number exceeds ``z``, to about three decimals."""
    return 1 / (1 + F.exp(F.greatest(F.lit(-30.0), F.least(F.lit(30.0), 1.5976 * z + 0.07056 * z * z * z))))


def randomness(token: Column, alphabet: str) -> Column:
    """Chance that a random string over ``alphabet`` looks at least as regular as the token.

    Three tests are combined: chi-squared for equal use of the letters, few runs
    above and below the middle of the alphabet, and correlation of neighbours.
    Ordinary names and words come out near 0, random strings anywhere up to 1.
    """
    size, n = len(alphabet), F.length(token).cast("double")
    letters = F.array(*map(F.lit, alphabet))
    squares = F.aggregate(letters, F.lit(0.0), lambda total, x:
                          total + F.pow(n - F.length(F.replace(token, x, F.lit(""))), 2))
    free = size - 1
    spread = 2 / (9 * free)
    uneven = (F.pow(F.greatest(size * squares / n - n, F.lit(0.0)) / free, 1 / 3) - (1 - spread)) / math.sqrt(spread)
    halves = F.translate(token, alphabet, "0" * (size // 2) + "1" * (size // 2))
    high = F.length(F.replace(halves, F.lit("0"), F.lit(""))).cast("double")
    expected = 2 * high * (n - high) / n + 1
    runs = F.length(F.regexp_replace(halves, "0+|1+", "x"))
    steady = (expected - runs) / F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(0.01)))
    values = F.transform(F.split(token, ""), lambda x: F.instr(F.lit(alphabet), x) - (size + 1) / 2)
    product = F.aggregate(F.zip_with(values, F.slice(values, F.lit(2), F.size(values)), lambda a, b: a * b), F.lit(0.0),
                          lambda total, x: total + F.coalesce(x, F.lit(0.0)))
    power = F.aggregate(values, F.lit(0.01), lambda total, x: total + x * x)
    # Runs and neighbours see the same order, by sign and by value: their correlation is (sqrt(3) / 2)^2.
    return _above((uneven + steady + product / power * F.sqrt(n)) / math.sqrt(3 + 2 * 0.75))


def long_strings(text: Column) -> Column:
    """Long strings that keep to the signs of one encoding: ``start, end, token, cut``.

    Paths and URLs often mix the signs of base64 and base64url. They are cut in
    both ways, into stretches without ``_-`` and into stretches without ``+/``,
    so that a key is whole in one of them. Such stretches can overlap.
    """
    def placed(found: Column, start: Column, cut: str) -> Column:
        return F.transform(found, lambda y: F.struct(
            (start + y["start"]).alias("start"), (start + y["end"]).alias("end"), y["token"].alias("token"), F.lit(cut).alias("cut")))

    def kept(x: Column) -> Column:
        stretches = F.concat(*[placed(located(x["token"], pattern), x["start"], cut) for cut, pattern in STRETCHES.items()])
        return F.when(x["token"].rlike("[+/]") & x["token"].rlike("[_-]"), stretches).otherwise(placed(F.array(x), F.lit(0), ""))

    return F.flatten(F.transform(located(text, TOKEN), kept))


def tested_tokens(text: Column) -> Column:
    """Long strings with letters: ``start, end, encoding, length_class, p, digest``.

    The encoding of a stretch also names the cut, as stretches often hold a piece
    of a path beside the key and so get limits of their own.
    """
    lettered = F.filter(long_strings(text), lambda x: x["token"].rlike("[A-Za-z]"))

    def tested(found: Column) -> Column:
        token = found["token"]
        token = F.when(token.rlike("^[0-9a-f]+$"), F.upper(token)).otherwise(token)
        encoding = p = None
        for name, pattern, alphabet in reversed(ENCODINGS):
            value = randomness(token, alphabet)
            fits = token.rlike(pattern)
            encoding = F.when(fits, F.lit(name)).otherwise(encoding) if encoding is not None else F.when(fits, F.lit(name))
            p = F.when(fits, value).otherwise(p) if p is not None else F.when(fits, value)
        return F.struct(found["start"].alias("start"), found["end"].alias("end"), F.concat(encoding, found["cut"]).alias("encoding"),
                        F.floor(2 * F.log2(F.length(token) / 20)).cast("int").alias("length_class"), p.alias("p"),
                        F.xxhash64(token).alias("digest"))

    return F.filter(F.transform(lettered, tested), lambda x: x["p"].isNotNull())


def random_limits(docs: DataFrame, false_share: float = 0.05, least: float = 0.025) -> dict[tuple[str, int], float]:
    """The least ``p`` from which strings count as random, by encoding and length class.

    Of truly random strings half have ``p`` over one half, so their number is
    known from that half; any surplus below is ordinary. The limit is the lowest
    that keeps ordinary strings under ``false_share`` of those accepted. Short
    strings, which tests tell apart less well, so get a higher limit where
    needed. Twice the deviation of such counts is allowed for chance. Covers all texts, and each different string counts once,
    however many copies there are. The counts that come to the driver have one row for each encoding, length class and step of ``p``.
    """
    counts = defaultdict(lambda: [0] * BINS)
    rows = (docs.select(F.explode(tested_tokens(F.coalesce("text", F.lit("")))).alias("x"))
            .select("x.encoding", "x.length_class", F.least(F.floor(F.col("x.p") * BINS), F.lit(BINS - 1)).alias("bin"), "x.digest")
            .distinct().groupBy("encoding", "length_class", "bin").count().collect())
    for row in rows:
        counts[row.encoding, row.length_class][row.bin] = row["count"]
    limits = {}
    for group, count in counts.items():
        random = 2 * sum(count[BINS // 2:])
        for step in range(math.ceil(least * BINS), BINS // 2 + 1):
            accepted = sum(count[step:])
            if accepted - random * (1 - step / BINS) <= false_share * accepted + 2 * math.sqrt(accepted):
                limits[group] = step / BINS
                break
    return limits


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``known_spans`` and ``random_spans`` to ``docs(text, ...)``, replacing columns of those names.

    Spans have ``kind, name, start, end``, in code points, the end exclusive, and can overlap.
    A random string that overlaps a known span is not reported again. Null texts
    count as empty; rows without secrets get empty arrays.
    """
    limits = random_limits(docs)
    text = F.coalesce("text", F.lit(""))
    table = F.create_map(*[F.lit(x) for (encoding, length_class), limit in sorted(limits.items())
                           for x in (f"{encoding} {length_class}", limit)]).cast("map<string,double>")
    accepted = F.filter(tested_tokens(text), lambda x: x["p"] >= F.try_element_at(
        table, F.concat_ws(" ", x["encoding"], x["length_class"])))
    overlap = lambda x, y: (x["start"] < y["end"]) & (y["start"] < x["end"])
    # A span is compared with groups of known ones, and then with those of the groups that it overlaps.
    groups = F.transform(_groups(F.col("known_spans")), lambda spans: F.struct(
        F.array_min(spans["start"]).alias("start"), F.array_max(spans["end"]).alias("end"), spans.alias("spans")))
    fresh = _with(groups, lambda known: F.filter(_spans(accepted, len(FORMS), RANDOM), lambda x: ~F.exists(
        known, lambda group: overlap(group, x) & F.exists(group["spans"], lambda y: overlap(x, y)))))
    return docs.withColumn("known_spans", known_secrets(text)).withColumn("random_spans", fresh.cast(f"array<{SPAN}>"))


def redacted(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in its texts replaced by ``mark``; overlapping ones become one mark.

    Other texts, null ones included, stay as they are, and so do all columns;
    ``n_chars``, if there, is brought up to date.
    """
    found = find_secrets(docs.select(F.struct("*").alias("doc"), F.col("text")))
    spans = _by_start(F.concat("known_spans", "random_spans"))
    after = lambda rest, n: F.substring(rest, n + 1, F.lit(2**31 - 1))
    state = lambda at, rest, out: F.struct(at.alias("at"), rest.alias("rest"), out.alias("out"))
    none = F.array().cast("array<string>")

    def cut(done: Column, x: Column) -> Column:
        gap = F.when(x["start"] >= done["at"], F.concat(F.substring(done["rest"], F.lit(1), x["start"] - done["at"]), F.lit(mark)))
        return state(F.greatest(done["at"], x["end"]), after(done["rest"], F.greatest(x["end"] - done["at"], F.lit(0))),
                     F.concat(done["out"], F.array(F.coalesce(gap, F.lit("")))))

    def cut_group(done: Column, group: Column) -> Column:
        """Take the spans' own stretch off the text first, so that each cut copies only that."""
        own = F.substring(done["rest"], F.lit(1), F.greatest(F.array_max(group["end"]) - done["at"], F.lit(0)))
        return F.aggregate(group, state(done["at"], own, none), cut, lambda x: state(
            x["at"], after(done["rest"], x["at"] - done["at"]), F.concat(done["out"], F.array(F.array_join(x["out"], "")))))

    clean = F.aggregate(_groups(spans), state(F.lit(0), F.col("text"), none), cut_group, lambda done: F.concat(
        F.array_join(done["out"], ""), done["rest"]))
    text = F.when(F.size("known_spans") + F.size("random_spans") > 0, clean).otherwise(F.col("text"))
    out = found.withColumn("clean", text)
    return out.select(*[
        F.col("clean").alias(name) if name == "text" else
        F.length("clean").cast(docs.schema[name].dataType).alias(name) if name == "n_chars" else
        F.col("doc")[name].alias(name) for name in docs.columns])


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["name"], x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents, without showing them.

    ``doc_id``, the numbers of each known form, the SHA-256 of the known spans
    and all spans as ``kind:start:end``.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs)
    names = F.transform("known_spans", lambda x: x["name"])
    counts = [(F.size(names) - F.size(F.array_remove(names, name))).cast("long").alias(f"n_{name}")
              for name, *_ in FORMS]
    return found.select("doc_id", *counts, F.sha2(_joined(F.col("known_spans")), 256).alias("base_sha256"),
                        _joined(_by_start(F.concat("known_spans", "random_spans"))).alias("spans"))
