"""One rating-model study over a data folder, with its stages written once and reused.

A study reads ``movie_ratings`` and ``movie_catalog`` from a folder and builds, in order:
the compact model input, the holdout stage, the validation stage, the labelled split,
the train effects, the penalty sweep, and the final refit. Each stage is written as a
Parquet table under the study's folder and read back, which cuts the plan lineage and
lets a stopped job resume from the last written stage. The folder name carries a
fingerprint of the inputs and parameters, so changed data never meets stale stages.

Stages of ratings hold numbers only. Titles, genres and release years are looked up by
movie where they are used, so no text is shuffled or written once per rating.
"""

from __future__ import annotations

import hashlib
import json
import os
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingkit.operators import effects as fx
from ratingkit.operators import evaluation as ev
from ratingkit.operators import split as sp
from ratingkit.operators.enrich import RECORD_COLUMNS, enrich_ratings, enrich_records, movie_attributes
from ratingkit.operators.joins import broadcast_if_within, compact, expand
from ratingkit.plans import store
from ratingkit.sources.tables import CATALOG, RATINGS, read_catalog, read_ratings, table_path


#: Changes when stages get other columns, so that those of an earlier layout are not read.
LAYOUT = "records and sums per movie"


@dataclass(frozen=True)
class StudyConfig:
    """Split fractions and seeds, the penalty grid and the RMSE goal."""

    holdout_p: float = 0.1
    holdout_seed: str = "holdout-1"
    validation_p: float = 0.2
    validation_seed: str = "validation-1"
    lambdas: tuple[float, ...] = ev.LAMBDA_GRID
    goal: float = ev.GOAL_RMSE


def _fingerprint(spark: SparkSession, data_dir: str, config: StudyConfig) -> str:
    """Changes with the parameters and with the tables that models are fitted on. New feed files
    leave it as it is, so that they are scored without a new fit."""
    tables = [store.version(spark, table_path(data_dir, name)) for name in (RATINGS, CATALOG)]
    return hashlib.sha1(json.dumps([LAYOUT, tables, asdict(config)], sort_keys=True).encode()).hexdigest()[:16]


_STUDIES: dict[tuple, "RatingStudy"] = {}


def study_for(spark: SparkSession, data_dir: str, config: StudyConfig | None = None) -> "RatingStudy":
    """The study of ``data_dir`` as its tables are now, shared within a Spark application."""
    config = config or StudyConfig()
    key = (spark.sparkContext.applicationId, _fingerprint(spark, data_dir, config))
    if key not in _STUDIES:
        _STUDIES[key] = RatingStudy(spark, data_dir, config)
    return _STUDIES[key]


class RatingStudy:
    """Materialized stages of the rating model over one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, config: StudyConfig | None = None,
                 work_dir: str | None = None, more_ratings: DataFrame | None = None):
        """``more_ratings`` are added to the folder's own; they need a ``work_dir`` of their own."""
        self.spark = spark
        self.more_ratings = more_ratings
        self.data_dir = data_dir
        self.config = config or StudyConfig()
        self.root = work_dir or os.path.join(
            store.checkpoint_root(spark), "ratingkit-study", _fingerprint(spark, data_dir, self.config)
        )
        self._meta_path = os.path.join(self.root, "_stages.json")

    # -- stage plumbing ------------------------------------------------------------------

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def _meta(self) -> dict:
        return store.read_json(self.spark, self._meta_path) or {}

    def stage(self, name: str, build, stats: tuple[str, ...] = ()) -> DataFrame:
        """Reads stage ``name`` if it was written before, else builds, writes and reads it."""
        path = self.path(name)
        if not store.exists(self.spark, path):
            store.write_table(build(), path)
            df = store.read_table(self.spark, path)
            if "copies" in stats:
                row = df.agg(F.count(F.lit(1)), F.max("copies")).first()
                info = {"rows": int(row[0]), "max_copies": int(row[1] or 0)}
            else:
                info = {"rows": df.count()}
            meta = self._meta()
            meta[name] = info
            store.write_json(self.spark, self._meta_path, meta)
        return store.read_table(self.spark, path)

    def feed_name(self, name: str, *tables: str) -> str:
        """The name of a stage that also reads feed tables, which changes with them."""
        versions = [store.version(self.spark, table_path(self.data_dir, t)) for t in tables]
        return f"{name}-{hashlib.sha1(json.dumps(versions).encode()).hexdigest()[:12]}"

    def rows(self, name: str) -> int | None:
        info = self._meta().get(name)
        return None if info is None else info.get("rows")

    def max_copies(self, name: str) -> int | None:
        info = self._meta().get(name)
        return None if info is None else info.get("max_copies")

    def persister(self, prefix: str):
        def persist(df: DataFrame, name: str) -> DataFrame:
            return self.stage(f"{prefix}_{name}", lambda: df)
        return persist

    def scalar(self, name: str, build) -> dict:
        """A small JSON stage holding scalars (a mean, a chosen penalty)."""
        path = self.path(f"{name}.json")
        doc = store.read_json(self.spark, path)
        if doc is None:
            doc = build()
            store.write_json(self.spark, path, doc)
        return doc

    def expand(self, df: DataFrame, stage: str) -> DataFrame:
        """One row per copy of a compact stage table."""
        return expand(df, "copies", self.max_copies(stage))

    # -- inputs and splits ---------------------------------------------------------------

    def ratings(self) -> DataFrame:
        own = read_ratings(self.spark, self.data_dir)
        return own if self.more_ratings is None else own.unionByName(self.more_ratings)

    def catalog(self) -> DataFrame:
        return read_catalog(self.spark, self.data_dir)

    def enriched_rows(self) -> DataFrame:
        """Row-level model input, computed lazily from the source tables."""
        return enrich_ratings(self.ratings(), self.catalog())

    @cached_property
    def movies(self) -> DataFrame:
        """movieId, title, genres and movieYear of every catalogued movie."""
        return broadcast_if_within(movie_attributes(self.catalog()))

    @cached_property
    def records(self) -> DataFrame:
        """The rated records, compact: identical ones once, with their count of copies.

        They are dealt by ranges of users, so later sums per user are nearly complete in each task.
        Ranges also go through the ratings of one user, so no user has to fit a task. Copies are few,
        and counting them before the shuffle would hold nearly every record in memory.
        """
        def build():
            rated = self.ratings().where(F.col("rating").isNotNull()).select(*RECORD_COLUMNS)
            return compact(rated.repartitionByRange("userId", "movieId"), RECORD_COLUMNS).sortWithinPartitions("userId", "timestamp")

        return self.stage("enriched", build, ("copies",))

    @property
    def enriched(self) -> DataFrame:
        """The model input: the compact records with title, genres, movieYear and rating_date."""
        return enrich_records(self.records, self.movies)

    @cached_property
    def holdout_strata(self) -> sp.Strata:
        doc = self.scalar("holdout_strata", lambda: asdict(sp.quartile_strata(self.records)))
        return sp.Strata(tuple(doc["breaks"]), doc["n_rows"])

    @cached_property
    def holdout_stage(self) -> DataFrame:
        """The records with drawn, side ('dev' or 'holdout') and reason of the first stage.

        The draw is written before the repair reads it three times (undrawn users,
        undrawn movies, drawn rows), so its ranking window runs once.
        """
        c = self.config
        drawn = self.stage("holdout_drawn", lambda: sp.draw(self.records, self.holdout_strata, c.holdout_p, c.holdout_seed))
        return self.stage("holdout_stage", lambda: sp.repair_cold_start(drawn, "holdout"), ("copies",))

    @cached_property
    def dev_input(self) -> DataFrame:
        return sp.dev_rows(self.holdout_stage, RECORD_COLUMNS)

    @cached_property
    def validation_strata(self) -> sp.Strata:
        doc = self.scalar("validation_strata", lambda: asdict(sp.quartile_strata(self.dev_input)))
        return sp.Strata(tuple(doc["breaks"]), doc["n_rows"])

    @cached_property
    def validation_stage(self) -> DataFrame:
        c = self.config

        drawn = self.stage("validation_drawn", lambda: sp.draw(
            self.dev_input, self.validation_strata, c.validation_p, c.validation_seed))
        return sp.repair_cold_start(drawn, "validation")

    @cached_property
    def split_records(self) -> DataFrame:
        """The labelled records, compact: split is 'train', 'validation' or 'holdout'."""
        def build():
            hold = self.holdout_stage.where(F.col("side") == "holdout").select(
                *RECORD_COLUMNS, F.lit("holdout").alias("split"), "copies")
            rest = self.validation_stage.select(
                *RECORD_COLUMNS,
                F.when(F.col("side") == "validation", "validation").otherwise("train").alias("split"),
                "copies",
            )
            return hold.unionByName(rest)

        return self.stage("split", build, ("copies",))

    @property
    def split(self) -> DataFrame:
        """The labelled model input: the records with title, genres, movieYear and rating_date."""
        return enrich_records(self.split_records, self.movies)

    def part(self, *splits: str) -> DataFrame:
        return self.split.where(F.col("split").isin(*splits))

    def part_records(self, *splits: str) -> DataFrame:
        return self.split_records.where(F.col("split").isin(*splits))

    @property
    def train(self) -> DataFrame:
        return self.part("train")

    @property
    def validation(self) -> DataFrame:
        return self.part("validation")

    @property
    def dev(self) -> DataFrame:
        return self.part("train", "validation")

    @property
    def holdout(self) -> DataFrame:
        return self.part("holdout")

    def split_rows(self) -> DataFrame:
        return self.expand(self.split, "split")

    # -- models --------------------------------------------------------------------------

    def _user_rows(self, name: str) -> int | None:
        return self.rows(name)

    @cached_property
    def train_mean(self) -> dict:
        def build():
            mu, n = fx.weighted_mean(self.part_records("train"))
            return {"mu": mu, "n_rows": n}
        return self.scalar("train_mean", build)

    @property
    def mu(self) -> float:
        return self.train_mean["mu"]

    @cached_property
    def train_effects(self) -> fx.EffectModel:
        """Unregularized sequential effects on train (lam = 0)."""
        return self._load_or_fit("train_effects", lambda p: fx.fit_sequential(
            self.part_records("train"), self.mu, (0.0,), persist=p, movies=self.movies))

    def _load_or_fit(self, prefix: str, fit) -> fx.EffectModel:
        model = fit(self.persister(prefix))
        model.counts = {name: self.rows(f"{prefix}_{name}") for name in model.tables}
        return model

    def regularized_effects(self, lam: float) -> fx.EffectModel:
        key = f"regularized_{float(lam)!r}"
        return self._load_or_fit(key, lambda p: fx.fit_sequential(
            self.part_records("train"), self.mu, (lam,), persist=p, movies=self.movies))

    @cached_property
    def sweep(self) -> DataFrame:
        return self.stage("sweep", lambda: ev.lambda_sweep(
            self.part_records("train"), self.part_records("validation"), self.mu, self.config.lambdas,
            persist=self.persister("sweep_effects"), movies=self.movies))

    @cached_property
    def best(self) -> dict:
        def build():
            row = ev.best_lambda(self.sweep).first()
            return {"lam": row["lam"], "rmse": row["rmse"]}
        return self.scalar("best_lambda", build)

    @property
    def best_lam(self) -> float:
        lam = self.best["lam"]
        if lam is None:
            raise ValueError("every penalty of the sweep has a null validation RMSE")
        return lam

    @cached_property
    def tuned_effects(self) -> fx.EffectModel:
        """Regularized effects on train at the best penalty."""
        return self.regularized_effects(self.best_lam)

    @cached_property
    def final_effects(self) -> fx.EffectModel:
        """Dev refit at the best penalty with the frozen unregularized train effects."""
        return self._load_or_fit("final", lambda p: fx.fit_frozen(
            self.part_records("train", "validation"), self.mu, self.train_effects, self.best_lam,
            user_rows=self.rows("train_effects_user"), persist=p, movies=self.movies))

    @cached_property
    def dev_mean(self) -> dict:
        def build():
            mu, n = fx.weighted_mean(self.part_records("train", "validation"))
            return {"mu": mu, "n_rows": n}
        return self.scalar("dev_mean", build)

    @cached_property
    def sequential_effects(self) -> fx.EffectModel:
        """Regularized refit on dev with dev's own mean, at the best penalty."""
        mu = self.dev_mean["mu"]
        return self._load_or_fit("sequential", lambda p: fx.fit_sequential(
            self.part_records("train", "validation"), mu, (self.best_lam,), persist=p, movies=self.movies))

    # -- scores --------------------------------------------------------------------------

    def holdout_predictions(self, model: fx.EffectModel | None = None) -> DataFrame:
        model = model or self.final_effects
        return self.predicted(self.part_records("holdout").drop("split"), model)

    def predicted(self, records: DataFrame, model: fx.EffectModel) -> DataFrame:
        """Records with genres, movieYear and the model's prediction."""
        return ev.predict(records, model, user_rows=model.counts.get("user"), movies=self.movies)

    def holdout_score(self, model: fx.EffectModel | None = None) -> DataFrame:
        scored = self.holdout_predictions(model)
        return ev.score(scored, copies="copies").select("n_rows", "rmse", "mae")

    @cached_property
    def final_holdout(self) -> dict:
        def build():
            row = self.holdout_score().first()
            return {"n_rows": row["n_rows"], "rmse": row["rmse"], "mae": row["mae"]}
        return self.scalar("final_holdout_score", build)

    @cached_property
    def ladder(self) -> DataFrame:
        return self.stage("ladder", lambda: ev.model_ladder(
            self.part_records("validation"), self.train_effects, user_rows=self.rows("train_effects_user"), movies=self.movies))

    def comparison(self) -> DataFrame:
        spark = self.spark
        best = spark.createDataFrame([(self.best["lam"], self.best["rmse"])], "lam double, rmse double")
        final = spark.createDataFrame([(self.final_holdout["rmse"],)], "rmse double")
        return ev.model_comparison(spark, self.ladder, best, final, self.config.goal)
