"""Jobs that tune, compare, train and validate the effects model.

Every job takes valid ratings and applies the same split. The penalty is tuned on the training set
only, and the validation set is used only to score the final model.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.ratings import RATING_KEY, drop_timestamps
from halfstar.models import evaluation, tuning
from halfstar.models.effects import EffectsModel
from halfstar.operators import holdouts
from halfstar.operators.sampling import SEED
from halfstar.sources.store import Store


def compute_tuning_scores(train: DataFrame, seed: int = SEED) -> DataFrame:
    """Score each candidate penalty on each tuning holdout of the training set."""
    return tuning.sweep_penalties(holdouts.tuning_splits(train, seed))


def split_and_tune(
    ratings: DataFrame, seed: int = SEED, rule: str = "best_split"
) -> tuple[holdouts.Subsets, float]:
    """Return the train/test/validation split and the penalty selected by ``rule``."""
    subsets = holdouts.split_train_test_validation(ratings, seed)
    return subsets, tuning.get_chosen_penalty(
        tuning.choices(compute_tuning_scores(subsets.train, seed)), rule
    )


def compare_models(
    ratings: DataFrame, output_dir: str, seed: int = SEED, rule: str = "best_split"
) -> DataFrame:
    """Write and return the ``leaderboard``."""
    leaderboard = evaluation.leaderboard(
        *split_and_tune(drop_timestamps(ratings), seed, rule)
    )
    return Store(ratings.sparkSession, output_dir).publish(leaderboard=leaderboard)[
        "leaderboard"
    ]


def train_final_model(
    ratings: DataFrame, model_dir: str, seed: int = SEED, rule: str = "best_split"
) -> EffectsModel:
    """Fit on the full development set with the tuned penalty, then save and reload the model."""
    subsets, lam = split_and_tune(drop_timestamps(ratings), seed, rule)
    EffectsModel.fit(subsets.dev, lam).save(model_dir)
    return EffectsModel.load(ratings.sparkSession, model_dir)


def score_validation_set(
    ratings: DataFrame, output_dir: str, seed: int = SEED, rule: str = "best_split"
) -> dict[str, DataFrame]:
    """Write and return the final model's ``predictions`` and its one-row ``score``."""
    subsets, lam = split_and_tune(drop_timestamps(ratings), seed, rule)
    predicted = EffectsModel.fit(subsets.dev, lam).predict(
        subsets.validation, by_user=True
    )
    with Store(ratings.sparkSession, output_dir).commit() as commit:
        predictions = commit.write(
            "predictions", predicted.select(*RATING_KEY, "rating", "pred")
        )
        score = evaluation.score(predictions).select(
            F.lit(lam).alias("lam"), "n", "rmse"
        )
        return {"predictions": predictions, "score": commit.write("score", score)}
