"""End-to-end analysis pipeline, from raw text files to final scores.

Each stage reads the output of upstream stages and commits to its own directory::

    loaded       ratings, movies, the quarantined lines and the run's settings
    split        validation and dev, and the prepared train and test sets
    report       the exploratory tables for dev
    training     a preview of the prepared dev set, and histograms of the train set
    tuning       the scores for all penalties and the penalty selected by each rule
    model        the final model
    leaderboard  the five models ranked by RMSE

To resume an interrupted run, rerun it: stages that have already committed are skipped.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.ratings import RATING_COLUMNS
from halfstar.models import evaluation, tuning
from halfstar.models.effects import EffectsModel
from halfstar.operators import cleaning, holdouts
from halfstar.operators.sampling import SEED
from halfstar.plans import ingest, report, training
from halfstar.sources.scratch import scratch_scope
from halfstar.sources.store import Store
from halfstar.sources.tables import create_single_row_df

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class AnalysisRun:
    """A single run of the analysis pipeline, tied to its output directory."""

    spark: SparkSession
    ratings_path: str
    movies_path: str
    output_dir: str
    seed: int = SEED
    rule: str = "best_split"

    def run(self) -> DataFrame:
        """Run the unfinished stages and return the leaderboard."""
        self._require_same_settings()
        stages = {
            "loaded": self._load,
            "split": self._split,
            "report": self._report,
            "training": self._report_training,
            "tuning": self._tune,
            "model": self._fit,
            "leaderboard": self._compare,
        }
        for name, run_stage in stages.items():
            if self.stage(name).last_commit() is not None:
                log.info("Stage %s is already finished", name)
                continue
            log.info("Running stage %s", name)
            with scratch_scope(self.spark):
                run_stage(self.stage(name))
        return self.stage("leaderboard").read("leaderboard")

    def stage(self, name: str) -> Store:
        """Return the store for the named stage's tables."""
        return Store(self.spark, f"{self.output_dir}/{name}")

    def _settings(self) -> dict:
        return {
            key: getattr(self, key)
            for key in ("ratings_path", "movies_path", "seed", "rule")
        }

    def _require_same_settings(self) -> None:
        if self.rule not in tuning.SELECTION_RULES:
            raise ValueError(f"rule must be one of {tuning.SELECTION_RULES}")
        if self.stage("loaded").last_commit() is not None:
            saved_settings = self.stage("loaded").read("settings").first().asDict()
            if saved_settings != self._settings():
                raise ValueError(
                    f"{self.output_dir} holds a run with other settings: {saved_settings}"
                )

    def _load(self, store: Store) -> None:
        settings = create_single_row_df(self.spark, **self._settings())
        with store.commit() as commit:
            ratings, _ = ingest.load_text_files(
                commit, self.ratings_path, self.movies_path
            )
            commit.write_all({"ratings": ratings, "settings": settings})

    def _split(self, store: Store) -> None:
        ratings, movies = map(self.stage("loaded").read, ("ratings", "movies"))
        subsets = holdouts.split_train_test_validation(ratings, self.seed)
        catalog = cleaning.prepare_catalog(movies)
        store.publish(
            validation=cleaning.with_catalog(subsets.validation, movies),
            dev=subsets.development.labelled("train", "test"),
            train=cleaning.prepare(subsets.train, catalog),
            test=cleaning.prepare(subsets.test, catalog),
        )

    def _report(self, store: Store) -> None:
        ratings, movies = map(self.stage("loaded").read, ("ratings", "movies"))
        report.write_report(self._dev(), movies, ratings.count(), store.path)

    def _report_training(self, store: Store) -> None:
        movies = self.stage("loaded").read("movies")
        report.write_training_report(
            self._dev(), self._dev("train"), movies, store.path
        )

    def _tune(self, store: Store) -> None:
        with store.commit() as commit:
            scores = commit.write(
                "scores", training.compute_tuning_scores(self._dev("train"), self.seed)
            )
            commit.write("choices", tuning.choices(scores))

    def _fit(self, store: Store) -> None:
        EffectsModel.fit(self._dev(), self._penalty()).save(store.path)

    def _compare(self, store: Store) -> None:
        train, test, validation = map(
            self.stage("split").read, ("train", "test", "validation")
        )
        holdout_splits = holdouts.Holdout(train, test), holdouts.Holdout(
            self._dev(), validation
        )
        subsets = holdouts.Subsets(*map(holdouts.Splits.of, holdout_splits))
        store.publish(leaderboard=evaluation.leaderboard(subsets, self._penalty()))

    def _dev(self, subset: str | None = None) -> DataFrame:
        dev = self.stage("split").read("dev")
        return (dev.filter(F.col("subset") == subset) if subset else dev).select(
            *RATING_COLUMNS
        )

    def _penalty(self) -> float:
        return tuning.get_chosen_penalty(
            self.stage("tuning").read("choices"), self.rule
        )
