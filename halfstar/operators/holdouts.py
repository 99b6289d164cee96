"""Split ratings into training and test sets.

A model can only score a rating if it has seen both the user and the movie. Holdouts are therefore
repaired to avoid cold starts: a sampled row moves back to the training set if its user or movie
appears only in sampled rows.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from halfstar.functions.ratings import (
    RATING_KEY,
    RATING_COLUMNS,
    explode_movie_and_user_ids,
    hex_prefix_to_int,
    hash_rating_key,
    get_rating_columns,
)
from halfstar.functions.times import has_valid_timestamp
from halfstar.operators.gathering import (
    attach_by_user,
    has_integer_ids,
    should_group_by_user,
)
from halfstar.operators.joins import (
    Lookup,
    attach,
    union_by_name,
    with_bloom_filter_flag,
)
from halfstar.operators.sampling import (
    MAX_SAMPLES,
    SEED,
    draw_stratified_samples,
    in_sample,
    sample_bit,
)
from halfstar.sources.scratch import materialize

# Hold out 10% of the ratings for validation and 20% of the rest for testing. Each of the five
# tuning splits holds out 20% of what remains.
VALIDATION_FRACTION = 0.1
TEST_FRACTION = 0.2
TUNING_FRACTION = 0.2
NUM_TUNING_SPLITS = 5


class Holdout(NamedTuple):
    """A single train/test split of the ratings."""

    train: DataFrame
    test: DataFrame


class Splits(NamedTuple):
    """Multiple train/test splits of the same ``ratings``.

    ``rows`` holds the ratings with a ``held_out`` bitmask, where bit i marks split i's test rows.
    """

    ratings: DataFrame
    rows: DataFrame
    n_splits: int

    @classmethod
    def of(cls, holdout: Holdout) -> "Splits":
        flagged = (
            rows.select(
                *RATING_KEY, "rating", F.lit(flag).cast("bigint").alias("held_out")
            )
            for flag, rows in enumerate(holdout)
        )
        rows = union_by_name(*flagged)
        return cls(rows.drop("held_out"), rows, 1)

    def holdout(self, index: int = 0) -> Holdout:
        is_held_out = in_sample("held_out", index)
        subsets = (
            self.rows.filter(condition) for condition in (~is_held_out, is_held_out)
        )
        return Holdout(*(rows.select(*self.ratings.columns) for rows in subsets))

    def labelled(self, train: str, test: str, index: int = 0) -> DataFrame:
        """Return the ratings with one split's ``train`` or ``test`` label in ``subset``."""
        subset = F.when(in_sample("held_out", index), test).otherwise(train)
        return self.rows.select(*self.ratings.columns, subset.alias("subset"))

    def listed(self) -> DataFrame:
        """Return one row per rating and split, with a 1-based ``rep`` and boolean ``held_out``."""
        split_numbers = F.explode(F.sequence(F.lit(1), F.lit(self.n_splits)))
        return self.rows.withColumn("rep", split_numbers).select(
            "rep",
            *self.ratings.columns,
            in_sample("held_out", F.col("rep") - 1).alias("held_out"),
        )


class Subsets(NamedTuple):
    """The validation set and the development set, which is split further into train and test."""

    development: Splits
    final: Splits  # all ratings, with the validation rows held out

    @property
    def validation(self) -> DataFrame:
        return self.final.holdout().test

    @property
    def dev(self) -> DataFrame:
        return self.development.ratings

    @property
    def train(self) -> DataFrame:
        return self.development.holdout().train

    @property
    def test(self) -> DataFrame:
        return self.development.holdout().test


def repair_holdouts(rows: DataFrame, n_splits: int = 1) -> Splits:
    """Convert the ``drawn`` bitmask to ``held_out``, moving cold-start rows back to training.

    ``rows`` must be materialized. IDs are checked once, against the unsampled rows, so moving a
    row back does not make its IDs count as seen.
    """
    cold_movies, cold_users = _find_cold_start_ids(rows, n_splits)
    join = (
        attach_by_user
        if should_group_by_user(rows, cold_movies, cold_users)
        else attach
    )
    repaired_mask = F.expr(
        "drawn & ~(coalesce(unknown_movie, 0) | coalesce(unknown_user, 0))"
    )

    def repair(subset: DataFrame) -> DataFrame:
        return (
            join(subset, cold_movies, cold_users)
            .withColumn("drawn", repaired_mask)
            .select(*rows.columns)
        )

    # Two broadcast joins on every read are cheaper than rewriting the rows. A shuffle is not, so
    # for large lookups, join only the sampled rows that may have a cold-start ID, and only once.
    if cold_movies.is_small and cold_users.is_small:
        repaired = repair(rows)
    else:
        flagged = with_bloom_filter_flag(rows, cold_movies, cold_users)
        is_candidate = F.expr("may_match AND drawn != 0")
        repaired_candidates = materialize(
            repair(flagged.filter(is_candidate).drop("may_match")), compact=True
        )
        repaired = union_by_name(
            flagged.filter(~is_candidate).drop("may_match"), repaired_candidates
        )
    ratings = rows.select(*get_rating_columns(rows))
    return Splits(ratings, repaired.withColumnRenamed("drawn", "held_out"), n_splits)


def stratified_holdouts(
    ratings: DataFrame, fraction: float, tag: str, n_splits: int = 1, seed: int = SEED
) -> Splits:
    """Sample independent stratified holdouts and repair each separately. They may overlap."""
    return repair_holdouts(
        draw_stratified_samples(ratings, fraction, tag, n_splits, seed), n_splits
    )


def validation_split(ratings: DataFrame, seed: int = SEED) -> Splits:
    """Hold out the validation set; the rest is the development set."""
    return stratified_holdouts(ratings, VALIDATION_FRACTION, "validation", seed=seed)


def development_split(dev: DataFrame, seed: int = SEED) -> Splits:
    """Hold out the test set from the development set; the rest is the training set."""
    return stratified_holdouts(dev, TEST_FRACTION, "test", seed=seed)


def tuning_splits(train: DataFrame, seed: int = SEED) -> Splits:
    """Sample holdouts from the training set for hyperparameter tuning."""
    return stratified_holdouts(train, TUNING_FRACTION, "tune", NUM_TUNING_SPLITS, seed)


def split_train_test_validation(ratings: DataFrame, seed: int = SEED) -> Subsets:
    """Hold out the validation set, and then the test set from what remains."""
    final = validation_split(ratings, seed)
    return Subsets(development_split(final.holdout().train, seed), final)


def labelled(**subsets: DataFrame) -> DataFrame:
    """Union the named subsets, recording each name in a ``subset`` column."""
    return union_by_name(
        *(rows.withColumn("subset", F.lit(name)) for name, rows in subsets.items())
    )


def flag_listed_pairs(ratings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add a boolean ``listed`` column marking ratings whose (user, movie) is in ``pairs``."""
    pair_lookup = Lookup.build(pairs.select(*RATING_KEY).distinct(), *RATING_KEY)
    flags = pair_lookup.select(F.lit(True).alias("listed"))
    if flags.is_small:
        flagged = attach(ratings, flags)
    else:
        bloom_flagged = with_bloom_filter_flag(ratings, flags)
        candidates = attach(bloom_flagged.filter("may_match"), flags)
        unlisted = bloom_flagged.filter("NOT may_match")
        flagged = candidates.unionByName(unlisted, allowMissingColumns=True).drop(
            "may_match"
        )
    return materialize(flagged.fillna({"listed": False}), compact=True)


def split_by_pairs(ratings: DataFrame, pairs: DataFrame) -> Splits:
    """Hold out the ratings of the given pairs, except for cold-start rows."""
    flagged = flag_listed_pairs(ratings, pairs)
    return repair_holdouts(flagged.withColumn("drawn", F.col("listed").cast("bigint")))


def unrepaired_holdout(ratings: DataFrame, pairs: DataFrame) -> Holdout:
    """Hold out all ratings of the given pairs, including cold-start users and movies."""
    flagged = flag_listed_pairs(ratings, pairs)
    return Holdout(
        *(
            flagged.filter(condition).drop("listed")
            for condition in ("NOT listed", "listed")
        )
    )


def leave_last_out_split(ratings: DataFrame) -> Splits:
    """Hold out the ratings at each user's latest valid timestamp, except for cold-start rows."""
    latest = (
        ratings.filter(has_valid_timestamp())
        .groupBy("user_id")
        .agg(F.max("ts_epoch").alias("last"))
    )
    sample_mask = F.zeroifnull(
        (F.col("ts_epoch") == F.col("last")).cast("bigint")
    ).alias("drawn")
    flagged = attach(ratings, Lookup.build(latest, "user_id")).select(
        *RATING_COLUMNS, sample_mask
    )
    return repair_holdouts(materialize(flagged))


def folds(ratings: DataFrame, k: int = NUM_TUNING_SPLITS, seed: int = SEED) -> Splits:
    """Create k-fold splits that test every rating exactly once, without cold-start repair.

    All ratings of a (user, movie) pair are assigned to the same fold.
    """
    if not 2 <= k <= MAX_SAMPLES:
        raise ValueError(f"k must be from 2 to {MAX_SAMPLES}")
    fold = hex_prefix_to_int(hash_rating_key(seed, "fold"), 8) % k
    rows = materialize(ratings.withColumn("held_out", sample_bit(fold)), compact=True)
    return Splits(rows.drop("held_out"), rows, k)


def _find_cold_start_ids(rows: DataFrame, n_splits: int) -> list[Lookup]:
    """Find the movies and users whose rows all fall in a sample, with a bitmask of those samples.

    The lookups are sized separately, so a small movie lookup is broadcast even with many users.
    """
    sides = ("movie", "user")
    ids = rows.select(explode_movie_and_user_ids(), "drawn")
    if has_integer_ids(rows):
        masks = _intersect_masks_by_id(ids, n_splits)
    else:
        masks = ids.groupBy("side", "id").agg(F.bit_and("drawn").alias("mask"))
    observation = Observation()
    count_exprs = (F.count_if(F.col("side") == side).alias(side) for side in sides)
    cold_start_ids = materialize(
        masks.filter("mask != 0").observe(observation, *count_exprs), compact=True
    )
    return [
        Lookup(cold_start_ids, ("side", "id"), observation.get[side])
        .side(side)
        .select(F.expr(f"mask AS unknown_{side}"))
        for side in sides
    ]


def _intersect_masks_by_id(ids: DataFrame, n_splits: int) -> DataFrame:
    """For each ``side`` and integer ``id``, return the ``mask`` of samples containing all its rows.

    Adjacent IDs are bit-packed into a 64-bit word, so a task holds and shuffles one row per word,
    which is at most one per ID. Each ID has one bit per sample, set if that sample left out any
    of its rows, plus a presence bit.
    """
    slot_width = n_splits + 1
    all_samples_mask = f"{(1 << n_splits) - 1}L"
    n_slots = 1 << ((64 // slot_width).bit_length() - 1)
    slot_sql = f"int(id & {n_slots - 1})"
    bits_sql = f"(~drawn & {all_samples_mask}) | shiftleft(1L, {n_splits})"
    by_word = ids.groupBy("side", F.expr(f"id - {slot_sql} AS first_id"))
    return (
        by_word.agg(
            F.expr(f"bit_or(shiftleft({bits_sql}, {slot_sql} * {slot_width})) AS word")
        )
        .withColumn("slot", F.expr(f"explode(sequence(0, {n_slots - 1}))"))
        .filter(f"bit_get(word, slot * {slot_width} + {n_splits}) = 1")
        .selectExpr(
            "side",
            f"cast(first_id + slot AS {dict(ids.dtypes)['id']}) AS id",
            f"~shiftright(word, slot * {slot_width}) & {all_samples_mask} AS mask",
        )
    )
