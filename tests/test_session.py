"""Session settings that plans depend on."""

from pyspark.sql import functions as F

from reelstats.session import configure


def test_only_tables_that_prove_small_are_broadcast(spark, tmp_path):
    configure(spark)
    spark.range(100).write.parquet(f"{tmp_path}/small")
    small = spark.read.parquet(f"{tmp_path}/small")
    grown = small.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(20_000))))

    def final_plan(right):
        joined = spark.range(200).join(right, "id", "left").groupBy().count()
        joined.collect()
        return joined._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]

    assert "BroadcastHashJoin" in final_plan(small)
    assert "BroadcastHashJoin" not in final_plan(grown)
