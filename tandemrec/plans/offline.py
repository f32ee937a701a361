"""Offline stages on a rating dump: split, features, candidates and their evaluation.

``RatingPipeline`` wires the operators together lazily: each property is a
DataFrame built on first use and shared by the later stages, so one query
plan never builds the same stage twice. The stage jobs (``job_*``) store
their tables under an output folder; the query functions return the rows a
caller asks for.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tandemrec.functions.pairs import marked
from tandemrec.operators import evaluation as ev
from tandemrec.operators import features as feat
from tandemrec.operators import interactions as inter
from tandemrec.operators import rankers as rk
from tandemrec.operators import retrieval as ret
from tandemrec.operators import training_set as ts
from tandemrec.operators import vectors as vec
from tandemrec.session import completed, file_state, shuffles_dropped, work_dir
from tandemrec.sources.files import write_metrics
from tandemrec.sources.tables import read_table, table_path


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's stored tables, under the shared work folder."""
    return f"{work_dir(spark)}/tandemrec/{name}-{uuid.uuid4().hex[:12]}"


class RatingPipeline:
    """The offline stages over one folder of raw tables, built lazily."""

    def __init__(self, spark: SparkSession, data_dir: str, positive_threshold: float = 4.0,
                 split_sizes=(0.8, 0.1, 0.1), pool_size: int = 500, top_k: int = 50,
                 max_neighbors: int = 100, min_similarity: float = 0.0,
                 rows_per_bucket: int = 200_000, run_time: datetime | None = None,
                 store_stages: bool = True, reuse_dir: str | None = None,
                 stage_dir: str | None = None, rebuild: bool = False,
                 apply_negative_sampling: bool = True):
        self.spark = spark
        self.reuse_dir = reuse_dir
        self.rebuild = rebuild
        self.apply_negative_sampling = apply_negative_sampling
        self.store_stages = store_stages
        self._stage_dir = stage_dir
        self.data_dir = data_dir
        self.positive_threshold = positive_threshold
        self.split_sizes = split_sizes
        self.pool_size = pool_size
        self.top_k = top_k
        self.max_neighbors = max_neighbors
        self.min_similarity = min_similarity
        self.rows_per_bucket = rows_per_bucket
        self.run_time = run_time or datetime.now(timezone.utc)

    def stored(self, df: DataFrame, name: str, partition_by=()) -> DataFrame:
        """Write a stage that later steps read several times to the shared work folder
        and read it back, so it is computed once and its lineage ends there."""
        if self.reuse_dir and completed(self.spark, f"{self.reuse_dir}/{name}"):
            return self.spark.read.parquet(f"{self.reuse_dir}/{name}")
        if not self.store_stages:
            return df
        if self._stage_dir is None:
            self._stage_dir = new_output_dir(self.spark, "stages")
        path = f"{self._stage_dir}/{name}"
        if not completed(self.spark, path):
            with shuffles_dropped(self.spark):
                df.write.mode("overwrite").partitionBy(*partition_by).parquet(path, compression="zstd")
        return self.spark.read.parquet(path)

    # raw tables
    @cached_property
    def ratings(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "ratings")

    @cached_property
    def movies(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "movies")

    # split
    @cached_property
    def interactions(self) -> DataFrame:
        return inter.labelled_interactions(self.ratings, self.positive_threshold)

    @cached_property
    def split(self) -> inter.Split:
        """The time split, stored by part: later stages read only the files of their part."""
        if self.reuse_dir and completed(self.spark, f"{self.reuse_dir}/interactions"):
            return inter.Split.from_stored(self.spark.read.parquet(f"{self.reuse_dir}/interactions"))
        tr, va, te = self.split_sizes
        split = inter.temporal_split(self.interactions, train_size=tr, valid_size=va,
                                     test_size=te, rows_per_bucket=self.rows_per_bucket)
        if not self.store_stages:
            return split
        return inter.Split.from_stored(self.stored(split.full, "interactions", ["split"]))

    @property
    def train(self) -> DataFrame:
        return self.split.train

    # features
    @cached_property
    def user_features(self) -> DataFrame:
        return self.stored(feat.user_features(self.train), "user_features")

    @cached_property
    def item_features(self) -> DataFrame:
        return self.stored(feat.item_features(self.train, self.movies), "item_features")

    @cached_property
    def genre_features(self) -> DataFrame:
        return feat.genre_explode(self.movies)

    # retrieval
    @cached_property
    def history(self) -> DataFrame:
        return self.stored(ret.user_item_history(self.train), "user_item_history")

    @cached_property
    def pool(self) -> DataFrame:
        return self.stored(ret.popularity_pool(self.item_features, pool_size=self.pool_size),
                           "popularity_pool")

    @cached_property
    def popularity_candidates(self) -> DataFrame:
        return self.stored(ret.popularity_candidates(self.history, self.pool, top_k=self.top_k,
                                                     generated_at=self.run_time),
                           "popularity_candidates")

    @cached_property
    def similarity(self) -> DataFrame:
        return self.stored(ret.item_similarity(ret.user_item_weights(self.history),
                                               max_neighbors=self.max_neighbors,
                                               min_similarity=self.min_similarity),
                           "item_similarity")

    def itemknn(self, aggregation: str = "sum") -> DataFrame:
        scores = ret.itemknn_scores(self.history, self.similarity, top_k=self.top_k, aggregation=aggregation)
        # Scores count to 9 decimals; as decimals they take half the room of doubles.
        knn = self.stored(scores.withColumn("retrieval_score", F.col("retrieval_score").cast("decimal(18,9)")),
                          f"itemknn_scores_{aggregation}")
        knn = knn.withColumn("retrieval_score", F.col("retrieval_score").cast("double"))
        return ret.itemknn_candidates(self.history, self.similarity, self.pool, top_k=self.top_k,
                                      popularity_top_k=self.top_k, aggregation=aggregation,
                                      generated_at=self.run_time, knn=knn,
                                      store=lambda df: self.stored(df, f"itemknn_fallback_{aggregation}"))

    @cached_property
    def itemknn_candidates(self) -> DataFrame:
        """Read from the stored neighbour and fallback lists, so no second copy of them is written."""
        if self.reuse_dir and completed(self.spark, f"{self.reuse_dir}/itemknn_candidates"):
            return self.spark.read.parquet(f"{self.reuse_dir}/itemknn_candidates")
        return self.itemknn("sum")

    # evaluation
    def relevant(self, part: str = "valid") -> DataFrame:
        return ev.ground_truth(self.split.part(part))

    @property
    def catalog_items(self) -> DataFrame:
        return self.item_features.select("item_id")

    def retrieval_candidates(self) -> dict[str, DataFrame]:
        return {"popularity": self.popularity_candidates,
                "itemknn_cosine": self.itemknn_candidates}

    def evaluation(self, part: str = "valid", k_values=ev.DEFAULT_K) -> DataFrame:
        return ev.compare_retrievers(self.retrieval_candidates(), self.relevant(part),
                                     self.catalog_items, k_values)


    # ranking sets
    def merging(self) -> DataFrame:
        return ts.merge_candidates({ts.POPULARITY_SOURCE: self.popularity_candidates,
                                    ts.ITEMKNN_SOURCE: self.itemknn_candidates})

    def labelled(self, *parts: str) -> DataFrame:
        """Merged candidates with a column for each of ``parts``: 1 if the pair is a positive there."""
        out = self.merging()
        for part in parts:
            out = ts.label_candidates(out, ts.future_positives(self.split.part(part)), part)
        return out

    @cached_property
    def labelled_candidates(self) -> DataFrame:
        """Labels of both later parts, stored as one table, as sampling reads it several times."""
        return self.stored(self.labelled("valid", "test"), "labelled_candidates")

    def ranking_set(self, part: str, sampled: bool | None = None) -> DataFrame:
        """Candidates labelled by ``part``, with features. Without ``sampled``, the pipeline's
        ``apply_negative_sampling`` decides, for the training and the validation set alike."""
        sampled = self.apply_negative_sampling if sampled is None else sampled
        labelled = self.labelled_candidates if sampled else self.labelled(part)
        return ts.ranking_dataset(labelled.select(*ts.MERGED_COLUMNS, F.col(part).alias("target")), self.user_features,
                                  self.item_features, apply_negative_sampling=sampled)

    @cached_property
    def training_set(self) -> DataFrame:
        """Sampled ranking set labelled by the valid part, frozen because fitting
        and medians read it many times."""
        return self.stored(self.ranking_set("valid"), "ranking_train")

    @cached_property
    def validation_set(self) -> DataFrame:
        """Sampled ranking set labelled by the test part."""
        return self.stored(self.ranking_set("test"), "ranking_valid")

    @cached_property
    def ranker_features(self) -> list[str]:
        return rk.feature_columns(self.training_set)

    @cached_property
    def fills(self) -> dict[str, float]:
        return rk.fill_values(self.training_set, self.ranker_features)

    @cached_property
    def logistic(self) -> rk.FittedRanker:
        return rk.fit_logistic(self.training_set, self.ranker_features, self.fills)

    @cached_property
    def boosted(self) -> rk.FittedRanker:
        return rk.fit_boosted(self.training_set, self.ranker_features, self.fills)

    def scored(self, fitted: rk.FittedRanker, rows: DataFrame) -> DataFrame:
        out = rk.rank_by_score(rk.score(fitted.model, rows))
        return out.select("user_id", "item_id", "target", "ranking_score",
                          F.col("model_rank").cast("int"))

    def ranker_metrics(self, rows: DataFrame) -> DataFrame:
        return ev.ranker_metrics(self.scored(self.logistic, rows), model_name="logreg") \
            .unionByName(ev.ranker_metrics(self.scored(self.boosted, rows),
                                           model_name="catboost"))


# Stage jobs: compose operators and store their tables under ``out_dir``.

def job_interactions(p: RatingPipeline, out_dir: str) -> DataFrame:
    """Raw ratings to labelled parts, stored as one table partitioned by split."""
    return store_output(p, p.split.full, out_dir, "interactions", ["split"])


def store_output(p: RatingPipeline, df: DataFrame, out_dir: str, name: str, partition_by=()) -> DataFrame:
    """Write a job output unless it is stored there and not to be rebuilt; return it as stored."""
    path = f"{out_dir}/{name}"
    if p.rebuild or not completed(p.spark, path):
        with shuffles_dropped(p.spark):
            df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return p.spark.read.parquet(path)


def job_features(p: RatingPipeline, out_dir: str) -> DataFrame:
    """Train split and catalog to user, item and per-genre feature tables."""
    store_output(p, p.user_features, out_dir, "user_features")
    store_output(p, p.genre_features, out_dir, "genre_features")
    return store_output(p, p.item_features, out_dir, "item_features")


def job_popularity(p: RatingPipeline, out_dir: str) -> DataFrame:
    """Build, validate, then store popularity candidates and the pool."""
    from tandemrec.operators.quality import raise_on_errors, validate_candidates

    raise_on_errors(validate_candidates(p.popularity_candidates, "popularity"))
    store_output(p, p.pool, out_dir, "popularity_pool")
    return store_output(p, p.popularity_candidates, out_dir, "popularity_candidates")


def job_itemknn(p: RatingPipeline, out_dir: str) -> DataFrame:
    """Validate item-KNN candidates with their fallback, then store them and the similarities."""
    from tandemrec.operators.quality import raise_on_errors, validate_candidates

    raise_on_errors(validate_candidates(p.itemknn_candidates, "itemknn_cosine"))
    store_output(p, p.similarity, out_dir, "item_similarity")
    return store_output(p, p.itemknn_candidates, out_dir, "itemknn_candidates")


def job_evaluate(p: RatingPipeline, out_dir: str) -> DataFrame:
    """Evaluate both retrievers on the valid part; store metrics and the best models."""
    metrics = p.evaluation("valid")
    write_metrics(metrics, f"{out_dir}/retrieval_metrics_csv", f"{out_dir}/retrieval_metrics_json")
    stored = p.spark.read.json(f"{out_dir}/retrieval_metrics_json", schema=metrics.schema)
    ev.best_model(stored).write.mode("overwrite").parquet(f"{out_dir}/best_retrieval_model")
    return stored


# Query functions: (spark, data_dir) -> DataFrame.

def prepare_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled interactions with their time-split part, as stored by the job."""
    out_dir = new_output_dir(spark, "interactions")
    return job_interactions(RatingPipeline(spark, data_dir, stage_dir=out_dir), out_dir)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, positive ratio and time bounds of each part and of all rows."""
    return inter.split_summary(RatingPipeline(spark, data_dir).split.full)


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return RatingPipeline(spark, data_dir).user_features


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item features; the job also stores user features and per-genre rows."""
    out_dir = new_output_dir(spark, "features")
    return job_features(RatingPipeline(spark, data_dir, stage_dir=out_dir), out_dir)


def genre_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.genre_explode(read_table(spark, data_dir, "movies"))


def popularity_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    return RatingPipeline(spark, data_dir).pool


def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return RatingPipeline(spark, data_dir).similarity


def user_item_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return RatingPipeline(spark, data_dir).history


def build_popularity_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    out_dir = new_output_dir(spark, "popularity")
    return job_popularity(RatingPipeline(spark, data_dir, stage_dir=out_dir), out_dir)


def build_itemknn_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    out_dir = new_output_dir(spark, "itemknn")
    return job_itemknn(RatingPipeline(spark, data_dir, stage_dir=out_dir), out_dir)


def build_latent_factor_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every train user the unseen items nearest to them in a latent space; also stores all vectors."""
    from tandemrec.operators.quality import raise_on_errors, validate_candidates

    out_dir = new_output_dir(spark, "latent-factors")
    p = RatingPipeline(spark, data_dir, stage_dir=out_dir)
    users, items = vec.latent_factors(ret.user_item_weights(p.history), p.stored)
    users, items = store_output(p, users, out_dir, "user_vectors"), store_output(p, items, out_dir, "item_vectors")
    seen = p.history.groupBy("user_id").agg(F.collect_list("item_id").alias("seen"))
    nearest = vec.nearest_items(users.join(seen, "user_id"), items, p.top_k).withColumn("retrieval_model", F.lit("latent_factors_v1"))
    found = p.stored(ret.itemknn_candidates(p.history, None, p.pool, popularity_top_k=p.top_k, generated_at=p.run_time,
                                            knn=p.stored(nearest, "nearest_items")), "checked_candidates")
    raise_on_errors(validate_candidates(found, "latent_factors"))
    return store_output(p, found, out_dir, "latent_factor_candidates")


def itemknn_max_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return RatingPipeline(spark, data_dir).itemknn("max")


def candidate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ret.candidate_summary(RatingPipeline(spark, data_dir).retrieval_candidates())


def candidate_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return ret.candidate_summary(RatingPipeline(spark, data_dir).retrieval_candidates(),
                                 approximate=True)


def candidate_positive_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate rows of each retriever that are positives of the valid and test parts."""
    p = RatingPipeline(spark, data_dir)
    valid, test = p.relevant("valid"), p.relevant("test")
    out = None
    for name, cands in p.retrieval_candidates().items():
        fallback = (F.col("retrieval_model") == F.lit(ret.FALLBACK_MODEL)).alias("_fallback")
        pairs = cands.select("user_id", "item_id", fallback)
        row = (marked(marked(pairs, valid, "_v"), test, "_t")
               .agg(F.count(F.lit(1)).alias("rows"),
                    F.count_if(F.col("_v") == 1).alias("valid_hits"), F.count_if(F.col("_t") == 1).alias("test_hits"),
                    F.count_if("_fallback").alias("fallback_rows"))
               .select(F.lit(name).alias("model_name"), "rows", "valid_hits", "test_hits",
                       "fallback_rows"))
        out = row if out is None else out.unionByName(row)
    return out


def valid_ground_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.ground_truth_lists(RatingPipeline(spark, data_dir).relevant("valid"))


def evaluate_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both retrievers against valid positives at k 10 and 50; stores metrics as CSV and
    JSON records and the best model by NDCG and MAP."""
    out_dir = new_output_dir(spark, "evaluation")
    return job_evaluate(RatingPipeline(spark, data_dir, stage_dir=out_dir), out_dir)


def evaluate_retrieval_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return RatingPipeline(spark, data_dir).evaluation("test")


def best_retrieval_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.best_model(RatingPipeline(spark, data_dir).evaluation("valid"))


def compare_itemknn_aggregations(spark: SparkSession, data_dir: str) -> DataFrame:
    p = RatingPipeline(spark, data_dir)
    return ev.compare_retrievers({"itemknn_sum": p.itemknn_candidates,
                                  "itemknn_max": p.itemknn("max")},
                                 p.relevant("valid"), p.catalog_items)


def popular_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popularity lists for every user who sent a request, unknown users included."""
    p = RatingPipeline(spark, data_dir)
    users = read_table(spark, data_dir, "rec_requests").select("user_id")
    return ret.popular_for_users(users, p.pool, p.history.select("user_id", "item_id"),
                                 top_k=p.top_k)


def job_ranking_sets(p: RatingPipeline, out_dir: str) -> DataFrame:
    """Store the sampled training set (valid labels) and validation set (test labels)."""
    store_output(p, p.validation_set, out_dir, "ranking_valid")
    return store_output(p, p.training_set, out_dir, "ranking_train")


def job_rankers(p: RatingPipeline, out_dir: str) -> DataFrame:
    """Fit both rankers, store them with feature order and fills, score and evaluate
    the validation set, store metrics, the best model and the set summary."""
    rk.save_model(p.logistic, f"{out_dir}/models/logreg")
    rk.save_model(p.boosted, f"{out_dir}/models/catboost")
    metrics = p.ranker_metrics(p.validation_set)
    write_metrics(metrics, f"{out_dir}/ranker_metrics_csv", f"{out_dir}/ranker_metrics_json")
    stored = p.spark.read.json(f"{out_dir}/ranker_metrics_json", schema=metrics.schema)
    ev.best_model(stored, metric_names=("ndcg",)).write.mode("overwrite").parquet(
        f"{out_dir}/best_ranker")
    ts.ranking_summary({"train": p.training_set, "validation": p.validation_set}) \
        .write.mode("overwrite").parquet(f"{out_dir}/ranking_summary")
    return stored


def merge_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return RatingPipeline(spark, data_dir).merging()


def build_ranking_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled ranker training set; the job also stores the validation set."""
    out_dir = new_output_dir(spark, "ranking")
    return job_ranking_sets(RatingPipeline(spark, data_dir, stage_dir=out_dir), out_dir)


def ranking_validation_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return RatingPipeline(spark, data_dir).validation_set


def ranking_set_unsampled(spark: SparkSession, data_dir: str) -> DataFrame:
    return RatingPipeline(spark, data_dir).ranking_set("valid", sampled=False)


def ranking_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    p = RatingPipeline(spark, data_dir)
    return ts.ranking_summary({"train": p.training_set, "validation": p.validation_set})


def ranker_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    p = RatingPipeline(spark, data_dir)
    return rk.fill_values_frame(spark, p.ranker_features, p.fills)


def ranker_fill_values_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    p = RatingPipeline(spark, data_dir)
    fills = rk.fill_values(p.training_set, p.ranker_features, approximate=True)
    return rk.fill_values_frame(spark, p.ranker_features, fills)


def logistic_ranker_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardisation and coefficients of the logistic ranker; the model is stored."""
    p = RatingPipeline(spark, data_dir)
    rk.save_model(p.logistic, f"{new_output_dir(spark, 'models')}/logreg")
    return rk.coefficient_report(spark, p.logistic)


def score_validation_set(spark: SparkSession, data_dir: str) -> DataFrame:
    p = RatingPipeline(spark, data_dir)
    return p.scored(p.logistic, p.validation_set)


def ranker_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each feature weighs in both rankers, read from the models as stored for serving."""
    p = RatingPipeline(spark, data_dir)
    out_dir = new_output_dir(spark, "models")
    rk.save_model(p.logistic, f"{out_dir}/logreg")
    rk.save_model(p.boosted, f"{out_dir}/catboost")
    return rk.importance_report(spark, rk.load_model(f"{out_dir}/logreg"), rk.load_model(f"{out_dir}/catboost"))


def boosted_ranker_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation set scored and ranked by the boosted ranker."""
    p = RatingPipeline(spark, data_dir)
    return p.scored(p.boosted, p.validation_set)


def train_rankers(spark: SparkSession, data_dir: str) -> DataFrame:
    out_dir = new_output_dir(spark, "rankers")
    return job_rankers(RatingPipeline(spark, data_dir, stage_dir=out_dir), out_dir)


def ranker_metrics_unsampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both rankers on every merged candidate labelled by the test part."""
    p = RatingPipeline(spark, data_dir)
    return p.ranker_metrics(p.ranking_set("test", sampled=False))


def job_validate(p: RatingPipeline, out_dir: str) -> DataFrame:
    """Check the raw tables. The report is stored when it holds no error, so a failed check is made again."""
    from tandemrec.operators.quality import raise_on_errors, validate_raw_tables
    from tandemrec.sources.tables import read_as_stored

    findings = validate_raw_tables(read_as_stored(p.spark, p.data_dir,
                                                  ("ratings", "movies", "tags", "links")))
    findings = p.spark.createDataFrame(findings.collect(), findings.schema)  # a row for each check
    raise_on_errors(findings)
    findings.write.mode("overwrite").parquet(f"{out_dir}/raw_table_checks")
    return findings


# Offline steps in order: name, job, and the outputs that mark the step as done.
OFFLINE_STEPS = [
    ("validate_raw_tables", job_validate, ["raw_table_checks"]),
    ("prepare_interactions", job_interactions, ["interactions"]),
    ("build_features", job_features, ["user_features", "item_features", "genre_features"]),
    ("build_popularity_candidates", job_popularity, ["popularity_pool", "popularity_candidates"]),
    ("build_itemknn_candidates", job_itemknn, ["item_similarity", "itemknn_candidates"]),
    ("evaluate_retrieval", job_evaluate, ["retrieval_metrics_csv", "retrieval_metrics_json",
                                          "best_retrieval_model"]),
    ("build_ranking_datasets", job_ranking_sets, ["ranking_train", "ranking_valid"]),
    ("train_rankers", job_rankers, ["models/logreg/metadata", "models/catboost/metadata",
                                    "ranker_metrics_csv",
                                    "ranker_metrics_json", "best_ranker", "ranking_summary"]),
]


def run_steps(spark: SparkSession, data_dir: str, out_dir: str, skip_existing: bool = True,
              continue_on_failure: bool = False, steps=None) -> list[dict]:
    """Run the offline steps in order into ``out_dir``. A step whose outputs all
    committed is skipped; outputs are checked after each step; each step's
    status and duration are appended to ``out_dir/step_status``. A failure stops
    the run unless ``continue_on_failure``. Without ``skip_existing`` every table is
    computed anew from the raw tables, and none is read from ``out_dir``. Outputs are written with overwrite,
    so a run restarted after a stop rewrites a half-written step and adds no
    row twice."""
    import time

    from tandemrec.functions.frames import literal_frame

    run_id = uuid.uuid4().hex[:12]
    p = RatingPipeline(spark, data_dir, reuse_dir=out_dir if skip_existing else None,
                       rebuild=not skip_existing)
    report = []
    for name, job, outputs in (steps or OFFLINE_STEPS):
        started = datetime.now(timezone.utc)
        t0 = time.time()
        done = all(completed(spark, f"{out_dir}/{o}") for o in outputs)
        error = ""
        if skip_existing and done:
            status = "skipped"
        else:
            try:
                job(p, out_dir)
                missing = [o for o in outputs if not completed(spark, f"{out_dir}/{o}")]
                status = "succeeded" if not missing else "failed"
                error = f"missing outputs: {missing}" if missing else ""
            except Exception as exc:
                status, error = "failed", f"{type(exc).__name__}: {exc}"[:2000]
        row = (run_id, name, status, float(time.time() - t0), started, error)
        report.append(dict(zip(("run_id", "step", "status", "seconds", "started_at", "error"), row)))
        literal_frame(spark, [row], "run_id string, step string, status string, seconds double, "
                                    "started_at timestamp, error string") \
            .write.mode("append").parquet(f"{out_dir}/step_status")
        if status == "failed" and not continue_on_failure:
            break
    return report


def run_offline_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """All offline steps from raw ratings to ranker metrics; returns the retrieval
    metrics the run stored. The output folder is named after the input's files, their
    sizes and times, and does not depend on the session: a later call resumes, and
    changed input starts anew."""
    import hashlib

    inputs = [file_state(spark, table_path(data_dir, t)) for t in ("ratings", "movies", "tags", "links")]
    key = hashlib.sha1(repr((data_dir, inputs)).encode()).hexdigest()[:12]
    shared = work_dir(spark).rpartition("/")[0]  # each session has its own folder below
    out_dir = f"{shared}/tandemrec-offline-{key}"
    report = run_steps(spark, data_dir, out_dir)
    failed = [r for r in report if r["status"] == "failed"]
    if failed:
        raise RuntimeError(f"offline step failed: {failed[0]['step']}: {failed[0]['error']}")
    schema = ("model_name string, k int, precision double, recall double, map double, "
              "ndcg double, coverage double, users_evaluated long, "
              "users_with_recommendations long, users_with_ground_truth long, "
              "avg_relevant_items_per_user double")
    return spark.read.schema(schema).json(f"{out_dir}/retrieval_metrics_json")
