"""All relations of the ratings model, derived lazily from the raw tables."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.relational import tag_source, union_all
from reelstats.plans import marts, staging
from reelstats.session import new_workdir
from reelstats.sources.folders import OWN
from reelstats.sources.raw import ADDITIONAL, HISTORY, MOVIES, read_raw

STAGING_RELATIONS = ("stg_movies", "stg_user_rating_history", "stg_ratings_for_additional_users")
INTERMEDIATE_RELATIONS = ("int_ratings_unified", "int_movie_kpi")
MART_RELATIONS = ("mart_top_movies", "mart_popularity_vs_quality", "mart_ratings_heatmap",
                  "mart_genre_performance", "mart_user_activity")


@dataclass
class RatingModel:
    """The ten relations over one set of raw inputs.

    Each property is a lazy DataFrame; nothing runs until an action. Shared
    inputs (the unified ratings, the per-movie moments) are the same plan
    objects, so a caller may persist or checkpoint them once for reuse.
    """

    raw_movies: DataFrame
    raw_history: DataFrame
    raw_additional: DataFrame
    overrides: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> RatingModel:
        return cls(read_raw(spark, data_dir, MOVIES), read_raw(spark, data_dir, HISTORY),
                   read_raw(spark, data_dir, ADDITIONAL))

    def sampled(self, fraction: float, seed: int = 17) -> RatingModel:
        """The same relations over an independent sample of the raw ratings, taken before they are parsed."""
        return RatingModel(self.raw_movies, self.raw_history.sample(fraction=fraction, seed=seed),
                           self.raw_additional.sample(fraction=fraction, seed=seed + 1))

    def _get(self, name: str, build) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        return build()

    @cached_property
    def stg_movies(self) -> DataFrame:
        return self._get("stg_movies", lambda: staging.clean_movies(self.raw_movies))

    @cached_property
    def stg_user_rating_history(self) -> DataFrame:
        return self._get("stg_user_rating_history",
                         lambda: staging.clean_ratings(self.raw_history))

    @cached_property
    def stg_ratings_for_additional_users(self) -> DataFrame:
        return self._get("stg_ratings_for_additional_users",
                         lambda: staging.clean_ratings(self.raw_additional))

    @property
    def cohorts(self) -> dict[str, DataFrame]:
        return {HISTORY: self.stg_user_rating_history,
                ADDITIONAL: self.stg_ratings_for_additional_users}

    @cached_property
    def int_ratings_unified(self) -> DataFrame:
        return self._get("int_ratings_unified", lambda: staging.unify_ratings(self.cohorts))

    @cached_property
    def quarantine(self) -> DataFrame:
        return staging.quarantine(self.cohorts)

    @cached_property
    def movie_moments(self) -> DataFrame:
        return self._get("movie_moments", lambda: marts.movie_moments(self.int_ratings_unified))

    @cached_property
    def int_movie_kpi(self) -> DataFrame:
        return self._get("int_movie_kpi", lambda: marts.movie_kpis(
            self.int_ratings_unified, self.stg_movies, moments=self.movie_moments))

    @cached_property
    def mart_top_movies(self) -> DataFrame:
        return marts.top_movies(self.int_movie_kpi)

    @cached_property
    def mart_popularity_vs_quality(self) -> DataFrame:
        return marts.popularity_vs_quality(self.int_movie_kpi)

    @cached_property
    def mart_ratings_heatmap(self) -> DataFrame:
        return marts.ratings_heatmap(self.int_ratings_unified)

    @cached_property
    def mart_genre_performance(self) -> DataFrame:
        return marts.genre_performance(self.int_ratings_unified, self.stg_movies,
                                       moments=self.movie_moments)

    @cached_property
    def mart_user_activity(self) -> DataFrame:
        return marts.user_activity(self.int_ratings_unified)

    @cached_property
    def movie_genre_bridge(self) -> DataFrame:
        return marts.genre_bridge(self.stg_movies)

    def staged_ratings(self) -> DataFrame:
        """Both staging cohorts tagged with ``src``, every row kept."""
        return union_all([tag_source(df.select(*staging.RATING_COLUMNS), label)
                          for label, df in self.cohorts.items()])

    def materialize(self, spark: SparkSession, staged: DataFrame | None = None) -> RatingModel:
        """Write the staged ratings once and derive later relations from them.

        ``staged`` holds these rows if they are known already; else the raw text is parsed.

        Jobs that read the ratings many times (the refresh, the quality report)
        parse the raw text once: the tagged staging rows go to a Parquet table
        in a fresh folder under the shared checkpoint root, which also cuts the
        lineage, so a lost executor re-reads that table instead of re-parsing.
        Staging and unified ratings become filters over it. The moments of each
        movie, which most marts and checks start from, are stored beside it.
        """
        path = new_workdir(spark, "staged-ratings")
        (self.staged_ratings() if staged is None else staged).write.parquet(path)
        OWN.add(path, path)
        self.staged_path = path
        staged = spark.read.parquet(path)
        for label, name in ((HISTORY, "stg_user_rating_history"),
                            (ADDITIONAL, "stg_ratings_for_additional_users")):
            self.overrides[name] = staged.filter(F.col("src") == label).drop("src")
        self.overrides["int_ratings_unified"] = staged.filter(staging.valid_rating())
        self.overrides["staged_ratings"] = staged
        for name in list(self.__dict__):
            if name not in ("raw_movies", "raw_history", "raw_additional", "overrides",
                            "stg_movies", "staged_path"):
                self.__dict__.pop(name, None)
        moments = new_workdir(spark, "movie-moments")
        marts.movie_moments(self.int_ratings_unified).write.parquet(moments)
        OWN.add(path, moments)
        self.overrides["movie_moments"] = spark.read.parquet(moments)
        return self

    def discard_staged(self, spark: SparkSession) -> None:
        """Remove the copies that :meth:`materialize` wrote; the relations built on it can't be read afterwards."""
        OWN.discard(spark, self.staged_path)

    def shared_null_sources(self) -> dict:
        """Staging and unified ratings as filters over the materialized rows."""
        staged = self.overrides.get("staged_ratings")
        if staged is None:
            return {}
        return {"stg_user_rating_history": (staged, F.col("src") == HISTORY),
                "stg_ratings_for_additional_users": (staged, F.col("src") == ADDITIONAL),
                "int_ratings_unified": (staged, staging.valid_rating())}

    def relation(self, name: str) -> DataFrame:
        return getattr(self, name)

    def relations(self) -> dict[str, DataFrame]:
        names = STAGING_RELATIONS + INTERMEDIATE_RELATIONS + MART_RELATIONS
        return {name: self.relation(name) for name in names}
