"""Mix sources to target weights.

Each source's texts form one stream of words, cut into blocks of equal length;
only the rest at the end is shorter. A source gives as many blocks as its target
asks for, the last one in part. They are taken in the order of a pseudorandom
permutation, a second time once all were taken, and each falls into one of the
output shards at random, so that the sources' counts within a shard are
multinomial. Texts keep their white space. Everything is made of Spark's own
expressions, and equal input gives an equal mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from reelstats.session import stored

WORD = r"[^\x20\x09-\x0D]+"
#: A word with the white space after it, and at the start of a text also that before it.
SPACED = r"(?:\A[\x20\x09-\x0D]+)?[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"
#: Words in a block.
BLOCK = 128
#: Steps of the permutations; each moves about half of the places.
SHUFFLES = 48


def targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
            most: float = 2.0) -> DataFrame:
    """Words to take from each source of ``sizes(source, source_size)``, one row for each.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    ``share`` times all words. None gives more than ``most`` times its size; what
    is over goes to the others by weight. The windows see one row per source.
    """
    everything = Window.partitionBy()
    ranked = sizes.withColumn("n", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("n") % len(weights) + 1).cast("int"))
    full = Window.orderBy("fills", "n").rowsBetween(Window.unboundedPreceding, -1)
    left = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(full), F.lit(0.0)))
    level = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(full), F.lit(0)))
    return (ranked.withColumn("weight", weight).withColumn("cap", most * F.col("source_size"))
            .withColumn("fills", F.col("cap") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("open", F.max(F.when(F.col("fills") > F.col("level"), F.col("level"))).over(everything))
            .select("source", "source_size", F.least("cap", F.coalesce(F.col("weight") * F.col("open"), "cap"))
                    .alias("target")))


def same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def placed(docs: DataFrame) -> DataFrame:
    """Give each row of ``docs(source, size, order, ...)`` the position ``first`` of its first word.

    Positions run through all words of a source, rows by ``order``. Rows are dealt
    into about the square root of their number of buckets, which are summed
    first; so neither a bucket nor the list of buckets becomes large.
    """
    buckets = int(docs.count() ** 0.5) + 1
    rows = docs.withColumn("bucket", F.pmod("order", F.lit(buckets)))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
              .select(F.col("source").alias("in_source"), F.col("bucket").alias("in_bucket"),
                      F.coalesce(F.sum("words").over(before), F.lit(0)).alias("start")))
    within = Window.partitionBy("source", "bucket").orderBy("order", "size", "row")
    running = F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn("within", F.coalesce(running, F.lit(0)))
            .join(starts, same(F.col("source"), F.col("in_source")) & (F.col("bucket") == F.col("in_bucket")))
            .withColumn("first", F.col("start") + F.col("within"))
            .drop("bucket", "within", "in_source", "in_bucket", "start"))


def shuffled(place: Column, size: Column, keys: Column) -> Column:
    """Where ``place`` goes in a permutation of the numbers from 0 to ``size - 1``.

    Each of ``keys``, numbers below ``size``, pairs the places whose sum it is, and
    a hash tells for each pair whether its two places are swapped.
    """
    def step(at: Column, key: Column) -> Column:
        other = F.pmod(key - at, size)
        return F.when(F.xxhash64(key, F.greatest(at, other)).bitwiseAND(F.lit(1)) == 0, at).otherwise(other)

    return F.aggregate(keys, place, step)


def slots(plan: DataFrame, shards: int, seed: int = 1) -> DataFrame:
    """The blocks of the mix: ``source, block, shard, slot, most``, a row for each time a block is taken.

    ``most`` is the number of words to take from the block's beginning. The rest
    of a source, which is no whole block, comes at the end of each turn.
    """
    chunk = 1 << 16
    keys = F.transform(F.sequence(F.lit(1), F.lit(SHUFFLES)), lambda n: F.pmod(F.xxhash64("source", n, F.lit(seed)), "whole"))
    chunks = (plan.filter("takes > 0")
              .withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(takes - 1) div {chunk}"))))
              .repartition("source", "chunk").withColumn("keys", F.when(F.col("whole") > 0, keys)))
    each = chunks.withColumn("slot", F.explode(F.sequence(
        F.col("chunk") * chunk, F.least((F.col("chunk") + 1) * chunk, "takes") - 1)))
    turn = F.pmod(F.col("slot"), "blocks")
    last = (F.col("slot") == F.col("takes") - 1) & (F.col("over") > 0)
    return each.select("source", F.when(turn < F.col("whole"), shuffled(turn, F.col("whole"), F.col("keys"))).otherwise(turn).alias("block"),
                       F.pmod(F.xxhash64("source", "slot", F.lit(seed)), F.lit(shards)).alias("shard"), "slot",
                       F.when(last, F.col("over") - turn * F.col("length")).otherwise(F.col("length")).alias("most"))


def mixed(docs: DataFrame, shards: int = 64, length: int = BLOCK) -> DataFrame:
    """Draw the mix from ``docs(row, doc_id, source, size, order)``; ``row`` is unique.

    Returns each row's ``doc_id, size, source_size, target`` with ``parts``: for
    each time that some of its words are taken, the ``shard`` and ``slot`` of the
    block, the ``position`` in it, the first word ``begin`` (from 0) and the number
    of ``words``. Rows without words, or not chosen, have none. Each source gives
    its target to the word, and no word is taken more than twice.
    """
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = (targets(sizes).withColumn("length", F.lit(length).cast("long")).withColumn("wanted", F.round("target").cast("long"))
            .withColumn("whole", F.expr("source_size div length"))
            .withColumn("blocks", F.expr("(source_size + length - 1) div length"))
            .withColumn("over", F.when(F.col("source_size") > 0, F.col("wanted") % F.col("source_size")).otherwise(0))
            .withColumn("takes", F.when(F.col("source_size") > 0, F.expr(
                "wanted div source_size * blocks + (over + length - 1) div length")).otherwise(0)))
    plan = stored(plan, "mix-plan")
    own = plan.select(F.col("source").alias("of"), "source_size", "target", "length")
    rows = stored(placed(docs).join(own, same(F.col("source"), F.col("of"))).drop("of"), "mix-rows")
    last = F.col("first") + F.col("size") - 1
    pieces = (rows.filter("size > 0").select("row", "source", "first", "size", "length", F.explode(
        F.sequence(F.expr("first div length"), F.expr("(first + size - 1) div length"))).alias("block")))
    start = F.col("block") * F.col("length")
    begin = F.greatest(F.col("first"), start)
    end = F.least(last, start + F.col("length") - 1)
    pieces = pieces.select("row", F.coalesce("source", F.lit("")).alias("source"), F.col("source").isNull().alias("none"), "block",
                           (begin - start).alias("position"), (begin - F.col("first")).alias("begin"), (end - begin + 1).alias("words"))
    drawn = slots(plan, shards).select(F.coalesce("source", F.lit("")).alias("source"),
                                       F.col("source").isNull().alias("none"), "block", "shard", "slot", "most")
    # Spark takes the slots for as small as the plan they grow from, and would broadcast them.
    parts = (pieces.join(drawn.hint("merge"), ["source", "none", "block"])
             .withColumn("words", F.least("words", F.col("most") - F.col("position"))).filter("words > 0")
             .groupBy("row").agg(F.collect_list(F.struct("shard", "slot", "position", "begin", "words")).alias("parts")))
    return (rows.join(parts.hint("merge"), "row", "left")
            .select("row", "doc_id", "source", "size", "source_size", "target",
                    F.coalesce("parts", F.array().cast(parts.schema["parts"].dataType)).alias("parts")))


def measured(docs: DataFrame, row: Column) -> DataFrame:
    """What :func:`mixed` needs to know of ``docs(doc_id, text, source)``; a null text has no words."""
    return stored(docs.select(row.alias("row"), "doc_id", "source",
                              F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                              F.xxhash64("doc_id", "text").alias("order")), "mix-sizes")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document the mix takes: ``doc_id, size, source_size, target, taken``, in words."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source")
    taken = F.aggregate("parts", F.lit(0).cast("long"), lambda total, x: total + x["words"])
    return (mixed(measured(docs, F.monotonically_increasing_id()))
            .select("doc_id", "size", "source_size", "target", taken.alias("taken")))


def mixed_texts(docs: DataFrame, length: int = BLOCK) -> DataFrame:
    """The mix itself: ``shard, slot, position, source, doc_id, text``, a row for each stretch of a document taken.

    Rows of equal ``shard``, ``source`` and ``slot`` make up one block of ``length``
    words, in order of ``position``. Stretches have the white space of their
    documents, so those of one document put together give its text. Texts without
    words are left out; null ids, repeated rows and other columns do no harm.
    """
    rows = stored(docs.select("doc_id", "text", "source", F.monotonically_increasing_id().alias("row")), "mix-texts")
    parts = mixed(measured(rows, F.col("row")), length=length).filter(F.size("parts") > 0).select("row", "parts")
    words = F.regexp_extract_all("text", F.lit(SPACED), F.lit(0))
    return (rows.join(parts.hint("merge"), "row").withColumn("words", words)
            .select("source", "doc_id", F.explode(F.transform("parts", lambda x: F.struct(
                x["shard"].alias("shard"), x["slot"].alias("slot"), x["position"].alias("position"),
                F.array_join(F.slice("words", (x["begin"] + 1).cast("int"), x["words"].cast("int")), "").alias("text"))))
                .alias("part"))
            .select("part.shard", "part.slot", "part.position", "source", "doc_id", "part.text"))
