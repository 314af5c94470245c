"""What listeners are likely to do next, learned from what they did: songs they may like, and
whether they come back."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.functions.timefns import MS_PER_DAY
from riverbed.operators.filters import known_user, song_plays
from riverbed.operators.identity import dense_ids
from riverbed.session import reliable_checkpoint, work_dir
from riverbed.sources.tables import read_table

log = logging.getLogger(__name__)

SONG = ["song", "artist"]

#: 2025-01-15 00:00 UTC: the jobs learn from plays before it, and later ones test them.
CUTOFF_MS = 1_736_899_200_000


# Recommendations.

def taste_groups(played: DataFrame, groups: int, artist_buckets: int = 128) -> DataFrame:
    """``(userId, taste)``: listeners grouped by the artists they play.

    A listener is a vector of their distinct songs by a hash of the artist, so its length is
    fixed and no artist needs a number."""
    bucket = F.pmod(F.xxhash64("artist"), F.lit(artist_buckets)).cast("int")
    per_bucket = played.groupBy("userId", bucket.alias("bucket")).agg(F.count(F.lit(1)).cast("double").alias("n"))
    counts = per_bucket.groupBy("userId").agg(F.map_from_entries(F.collect_list(F.struct("bucket", "n"))).alias("_n"))
    buckets = F.sequence(F.lit(0), F.lit(artist_buckets - 1))
    dense = F.transform(buckets, lambda b: F.coalesce(F.try_element_at("_n", b), F.lit(0.0)))
    vectors = Normalizer(inputCol="_songs", outputCol="features").transform(
        counts.select("userId", array_to_vector(dense).alias("_songs")))
    vectors = reliable_checkpoint(vectors.select("userId", "features"))
    if groups == 1 or vectors.isEmpty():
        return vectors.select("userId", F.lit(0).alias("taste"))
    return (KMeans(k=groups, seed=1, maxIter=10, predictionCol="taste").fit(vectors).transform(vectors)
            .select("userId", "taste"))


def recommend_songs(plays: DataFrame, per_user: int = 10, groups: int = 16, prior_listeners: int = 200) -> DataFrame:
    """``(user_id, rank, song, artist, score)``: for each listener the ``per_user`` songs that
    they have not played and that most of the listeners with a like taste have; all such
    songs if there are fewer.

    ``score`` is a song's share of listeners in the taste group, where ``prior_listeners``
    more count who listen as everybody does, so small groups do not rank songs by chance.

    Each group ranks all songs once.  A listener of ``n`` songs has ``per_user`` unplayed ones
    among the first ``n + per_user``, so no more of the ranking is read for them, and the
    work grows with the plays instead of with listeners times songs."""
    played = reliable_checkpoint(known_user(plays).where("song IS NOT NULL AND artist IS NOT NULL")
                                 .select("userId", *SONG).distinct())
    tastes = reliable_checkpoint(taste_groups(played, groups))
    sizes = {r.taste: r["count"] for r in tastes.groupBy("taste").count().collect()}  # one row per group
    total = sum(sizes.values())
    size_of = F.create_map(*[F.lit(x) for pair in (sizes or {0: 0}).items() for x in pair])

    per_group = played.join(tastes, "userId").groupBy(*SONG, "taste").agg(F.count(F.lit(1)).alias("n"))
    heard = per_group.groupBy(*SONG).agg(F.map_from_entries(F.collect_list(F.struct("taste", "n"))).alias("_in"),
                                         F.sum("n").alias("_all"))
    scored = (heard.withColumn("taste", F.explode(F.map_keys(size_of)))
              .withColumn("score", (F.coalesce(F.try_element_at("_in", F.col("taste")), F.lit(0))
                                    + prior_listeners * F.col("_all") / max(total, 1))
                          / (F.element_at(size_of, F.col("taste")) + prior_listeners))
              .select("taste", *SONG, "score", (-F.col("score")).alias("_order")))
    ranked = dense_ids(scored, ["taste", "_order", *SONG], "_id").drop("_order")
    starts = {r.taste: r.first for r in ranked.groupBy("taste").agg(F.min("_id").alias("first")).collect()}
    start_of = F.create_map(*[F.lit(x) for pair in (starts or {0: 0}).items() for x in pair])

    wanted = (played.groupBy("userId").agg(F.count(F.lit(1)).alias("_played")).join(tastes, "userId")
              .select("userId", F.explode(F.sequence(F.element_at(start_of, F.col("taste")),
                                                     F.element_at(start_of, F.col("taste")) + F.col("_played")
                                                     + F.lit(per_user - 1))).alias("_id"), "taste"))
    best = Window.partitionBy("userId").orderBy("_id")
    return (wanted.join(ranked, ["taste", "_id"]).join(played, ["userId", *SONG], "left_anti")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= per_user)
            .select(F.col("userId").alias("user_id"), "rank", *SONG, "score"))


# Forecasts of return.

HABITS = ["recency", "days_7", "days_14", "days_28", "plays", "plays_7"]


def listening_habits(events: DataFrame, at_ms: int, lookback_days: int = 28) -> DataFrame:
    """One row per listener with a play before ``at_ms``: how recently, on how many days and
    how much they listened up to then.  Nothing from before the lookback counts but that they
    listened, so habits taken at different times can be compared."""
    age = F.least(F.floor((at_ms - 1 - F.col("ts")) / MS_PER_DAY), F.lit(lookback_days)).cast("int")
    days = (known_user(song_plays(events)).where(F.col("ts") < at_ms)
            .groupBy("userId", age.alias("age")).agg(F.count(F.lit(1)).alias("n")))
    within = lambda d: F.col("age") < d
    logged = lambda d: F.log1p(F.coalesce(F.sum(F.when(within(d), F.col("n"))), F.lit(0)).cast("double"))
    return days.groupBy("userId").agg(
        F.log1p(F.min("age").cast("double")).alias("recency"),
        *[F.count_if(within(d)).cast("double").alias(f"days_{d}") for d in (7, 14, 28)],
        logged(lookback_days).alias("plays"), logged(7).alias("plays_7"))


def _with_return(habits: DataFrame, events: DataFrame, from_ms: int, to_ms: int | None = None) -> DataFrame:
    later = known_user(song_plays(events)).where(F.col("ts") >= from_ms)
    later = later if to_ms is None else later.where(F.col("ts") < to_ms)
    return (habits.join(later.select("userId").distinct().withColumn("returned", F.lit(True)), "userId", "left")
            .withColumn("returned", F.coalesce("returned", F.lit(False))))


def train_return_model(events: DataFrame, at_ms: int, model_path: str, horizon_days: int = 17) -> PipelineModel:
    """Learn who returns within ``horizon_days`` from events before ``at_ms`` alone: from the
    habits at the horizon's length before it, and from who came back since.  The model is
    saved in ``model_path``."""
    start = at_ms - horizon_days * MS_PER_DAY
    # One made-up listener of either kind keeps the model defined for any log.
    examples = (_with_return(listening_habits(events, start), events, start, at_ms)
                .select(*HABITS, F.col("returned").cast("double").alias("label")))
    prior = events.sparkSession.createDataFrame([(*[0.0] * len(HABITS), y) for y in (0.0, 1.0)], examples.schema)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=HABITS, outputCol="features"),
        LogisticRegression(regParam=0.01, maxIter=50)]).fit(reliable_checkpoint(examples.unionByName(prior)))
    model.write().save(model_path)
    return model


def forecast_returns(model: PipelineModel, events: DataFrame, at_ms: int) -> DataFrame:
    """``(userId, return_probability)`` of everybody who listened before ``at_ms``."""
    scored = model.transform(listening_habits(events, at_ms))
    return scored.select("userId", F.get(vector_to_array("probability"), F.lit(1)).alias("return_probability"))


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Mean squared error of the forecast, and that of giving everybody the true share."""
    y = F.col("returned").cast("double")
    return forecast.agg(F.count(F.lit(1)).alias("listeners"),
                        F.avg((F.col("return_probability") - y) ** 2).alias("forecast_error"),
                        F.var_pop(y).alias("constant_share_error"))


# Jobs over a folder of input tables.

def song_recommendations_job(spark: SparkSession, root: str) -> DataFrame:
    """Ten new songs for each listener, from the plays before the cutoff."""
    return recommend_songs(song_plays(read_table(spark, root, "log_events")).where(F.col("ts") < CUTOFF_MS))


def listener_return_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    """Each listener's chance to return after the cutoff, beside whether they did.  The model
    is saved with the forecast's error and that of a constant forecast beside it."""
    events, path = read_table(spark, root, "log_events"), f"{work_dir(spark, 'return_model')}/model"
    train_return_model(events, CUTOFF_MS, path)
    forecast = forecast_returns(PipelineModel.load(path), events, CUTOFF_MS)
    out = reliable_checkpoint(_with_return(forecast, events, CUTOFF_MS).select(
        F.col("userId").alias("user_id"), "returned", "return_probability"))
    errors = reliable_checkpoint(forecast_errors(out))
    errors.write.json(f"{path}_errors")
    log.info("return forecast: %s", errors.first())
    return out
