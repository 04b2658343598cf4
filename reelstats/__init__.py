"""reelstats: ratings analytics on Spark.

Loads a movie catalog and two rating exports, cleans and unifies them, builds
per-movie, per-genre, per-month and per-user marts, checks the data with
declarative quality rules, and offers approximate, similarity, recommender
and streaming variants of the same work. Every job is a composition of
DataFrame operations, so the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
