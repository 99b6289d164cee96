"""Backtests that train only on earlier ratings. Ratings without a valid timestamp are excluded."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.ratings import RATING_KEY, RATING_COLUMNS
from halfstar.functions.times import has_valid_timestamp, rating_date
from halfstar.models.effects import DEFAULT_PENALTY, shrunken_effect
from halfstar.operators.gathering import UserGroups
from halfstar.operators.history import with_prior_totals
from halfstar.operators.joins import Lookup, attach
from halfstar.operators.totals import roll_up_totals, count_ratings, rating_totals
from halfstar.sources.scratch import materialize

_ERROR_SUMS_SCHEMA = (
    "year int, n bigint, n_cold bigint, gap_squares double, squares double"
)


def backtest_by_year(ratings: DataFrame, lam: float = DEFAULT_PENALTY) -> DataFrame:
    """Evaluate each UTC year after the first with an effects model trained on all earlier years.

    All models are fitted in the same passes over the data. A user effect is needed only for years
    in which the user is active, so ratings are replicated for those years, not every later year.
    """
    rows = ratings.filter(has_valid_timestamp()).withColumn(
        "rated_in", F.year(rating_date())
    )
    rows = rows.select(*RATING_KEY, "rating", "rated_in")
    by_movie = materialize(rating_totals(rows, "movie_id", "rated_in"), compact=True)
    means = _compute_yearly_means(by_movie)
    error_sums = UserGroups(rows, count_ratings(by_movie)).map(
        [_build_movie_histories(by_movie)],
        _make_group_scorer({row.year: row.mu for row in means.rows.collect()}, lam),
        _ERROR_SUMS_SCHEMA,
        lambda skewed_rows: _sum_errors_by_user(
            skewed_rows, means, _fit_yearly_movie_effects(by_movie, means, lam), lam
        ),
    )
    return (
        attach(error_sums, means)
        .groupBy("year", "n_train")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("sum(n_cold) AS n_cold"),
            F.expr("sqrt(sum(gap_squares) / sum(n)) AS rmse_mean"),
            F.expr("sqrt(abs(sum(squares)) / sum(n)) AS rmse"),
        )
    )


def predict_point_in_time(
    ratings: DataFrame, lam: float = DEFAULT_PENALTY
) -> DataFrame:
    """Predict each rating from the global mean and movie effect of strictly earlier timestamps."""
    mu, n = F.col("mu_before"), F.col("n_before")
    pred = F.when(n > 0, (F.col("total_before") + lam * mu) / (n + lam)).otherwise(mu)
    return (
        with_prior_totals(ratings.filter(has_valid_timestamp()), "movie_id")
        .withColumn("mu_before", F.try_divide("total_all", "n_all"))
        .select(*RATING_COLUMNS, mu, n, pred.alias("pred"))
    )


def _build_movie_histories(by_movie: DataFrame) -> Lookup:
    """Collect each movie's yearly totals into a ``history`` array, cheaper to copy than rows."""
    history = F.sort_array(F.collect_list(F.struct("rated_in", "n", "total"))).alias(
        "history"
    )
    # Repartition first: map-side aggregation does not reduce the shuffle size for collect_list.
    rows = by_movie.repartition("movie_id").groupBy("movie_id").agg(history)
    return Lookup.build(rows, "movie_id")


def _make_group_scorer(means: dict[int, float], lam: float) -> Callable[..., pa.Table]:
    """Return a function that computes yearly error sums for a group of users.

    A group must contain all ratings of its users. The function is self-contained so that it can be
    serialized with the tasks.
    """
    int_fields = {"year": pa.int32(), "n": pa.int64(), "n_cold": pa.int64()}
    schema = pa.schema(
        int_fields | {"gap_squares": pa.float64(), "squares": pa.float64()}
    )

    def group_indices_by_year(years):
        order = np.argsort(years, kind="stable")
        unique_years, starts = np.unique(years[order], return_index=True)
        return dict(zip(unique_years.tolist(), np.split(order, starts[1:])))

    def expand_ranges(starts, ends):
        """Return all indices in the ranges, along with the id of the range each belongs to."""
        lengths = ends - starts
        range_ids = np.repeat(np.arange(len(starts)), lengths)
        return (
            np.arange(len(range_ids)) + (ends - lengths.cumsum())[range_ids],
            range_ids,
        )

    def score_group(rows: pa.Table, movies: pa.Table) -> pa.Table:
        movie_ids, history = (
            movies[name].combine_chunks() for name in ("movie_id", "history")
        )
        yearly_totals = pa.RecordBatch.from_struct_array(history.flatten())
        user_idx = pc.index_in(rows["user_id"], rows["user_id"].unique()).to_numpy()
        order = np.lexsort((rows["rated_in"].to_numpy(), user_idx))
        user_idx = user_idx[order]
        years = rows["rated_in"].to_numpy()[order]
        ratings = rows["rating"].to_numpy()[order]
        movie_idx = (
            pc.index_in(rows["movie_id"], movie_ids)
            .fill_null(len(movie_ids))
            .to_numpy()[order]
        )
        bounds = np.flatnonzero(
            np.r_[True, (np.diff(user_idx) != 0) | (np.diff(years) != 0), True]
        )
        user_starts = np.searchsorted(user_idx, user_idx[bounds[:-1]])
        segments_by_year = group_indices_by_year(years[bounds[:-1]])
        deltas_by_year = group_indices_by_year(yearly_totals["rated_in"].to_numpy())
        delta_movie_idx = history.value_parent_indices().to_numpy()
        delta_n, delta_total = (
            yearly_totals[name].fill_null(0).to_numpy() for name in ("n", "total")
        )
        (n, total), scores = np.zeros((2, len(movie_ids) + 1)), []

        def compute_residuals(row_idx, mu):
            support = n[movie_idx[row_idx]]
            return (
                ratings[row_idx]
                - mu
                - (total[movie_idx[row_idx]] - support * mu) / (support.clip(1) + lam)
            )

        for year in sorted(segments_by_year.keys() | deltas_by_year.keys()):
            if year in segments_by_year and year in means:
                year_idx, mu = segments_by_year[year], means[year]
                train_idx, range_ids = expand_ranges(
                    user_starts[year_idx], bounds[year_idx]
                )
                n_train = bounds[year_idx] - user_starts[year_idx]
                b_u = np.bincount(
                    range_ids, compute_residuals(train_idx, mu), len(year_idx)
                ) / (n_train.clip(1) + lam)
                test_idx, range_ids = expand_ranges(
                    bounds[year_idx], bounds[year_idx + 1]
                )
                n_cold = np.count_nonzero(
                    (n_train[range_ids] == 0) | (n[movie_idx[test_idx]] == 0)
                )
                errors = (
                    ratings[test_idx] - mu,
                    compute_residuals(test_idx, mu) - b_u[range_ids],
                )
                scores.append(
                    (year, len(test_idx), n_cold, *(np.square(x).sum() for x in errors))
                )
            if year in deltas_by_year:
                year_idx = deltas_by_year[year]
                n[delta_movie_idx[year_idx]] += delta_n[year_idx]
                total[delta_movie_idx[year_idx]] += delta_total[year_idx]
        return pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in scores], schema
        )

    return score_group


def _sum_errors_by_user(
    rows: DataFrame, means: Lookup, movies: Lookup, lam: float
) -> DataFrame:
    """Compute error sums per user and year, allowing a user's rows to span multiple tasks."""
    active_years = rows.groupBy("user_id").agg(F.collect_set("rated_in").alias("years"))
    users = Lookup.build(active_years, "user_id")
    exploded = (
        attach(rows, users)
        .select(
            "user_id",
            "movie_id",
            "rating",
            "rated_in",
            F.explode("years").alias("year"),
        )
        .filter("rated_in <= year")
    )

    deviation = F.col("rating") - F.col("mu")
    residual = deviation - F.coalesce("b_i", F.lit(0.0))
    is_test = F.col("rated_in") == F.col("year")
    by_user = (
        attach(exploded, means, movies)
        .filter("mu IS NOT NULL")
        .groupBy("year", "user_id")
        .agg(
            F.count_if(~is_test).alias("n_earlier"),
            (F.sum(F.when(~is_test, residual)) / (F.count_if(~is_test) + lam)).alias(
                "b_u"
            ),
            F.count_if(is_test).alias("n"),
            F.count_if(is_test & F.col("b_i").isNull()).alias("n_new_movie"),
            F.sum(F.when(is_test, deviation * deviation)).alias("gap_squares"),
            F.sum(F.when(is_test, residual)).alias("excess"),
            F.sum(F.when(is_test, residual * residual)).alias("squares"),
        )
        .fillna({"b_u": 0.0})
    )
    return by_user.selectExpr(
        "year",
        "n",
        "IF(n_earlier = 0, n, n_new_movie) AS n_cold",
        "gap_squares",
        "squares - b_u * (2 * excess - n * b_u) AS squares",
    )


def _compute_yearly_means(by_movie: DataFrame) -> Lookup:
    """Return the training set size ``n_train`` and mean ``mu`` for each test ``year``."""
    prior_years = Window.orderBy("rated_in").rowsBetween(Window.unboundedPreceding, -1)
    by_year = roll_up_totals(by_movie, "rated_in").select(
        F.col("rated_in").alias("year"),
        F.sum("n").over(prior_years).alias("n_train"),
        (F.sum("total").over(prior_years) / F.sum("n").over(prior_years)).alias("mu"),
    )
    return Lookup.build(by_year.dropna(), "year")


def _fit_yearly_movie_effects(by_movie: DataFrame, means: Lookup, lam: float) -> Lookup:
    """For each test ``year``, fit ``b_i`` for all movies rated in earlier years."""
    years = F.lit([row.year for row in means.rows.collect()]).cast("array<int>")

    # A movie's running totals apply to each later year, through the next year in which it is rated.
    movie_window = Window.partitionBy("movie_id").orderBy("rated_in")
    history = (
        by_movie.withColumns(
            {name: F.sum(name).over(movie_window) for name in ("n", "total")}
        )
        .withColumn("until", F.lead("rated_in").over(movie_window))
        .withColumn("year", F.explode(years))
        .filter("rated_in < year AND (until IS NULL OR year <= until)")
    )
    b_i = shrunken_effect(F.col("mu"), lam).alias("b_i")
    movies = attach(history, means).select("movie_id", "year", b_i)
    return Lookup.build(movies, "movie_id", "year")
