"""SQL expressions and common table expressions (CTEs) shared by the DuckDB queries."""

COLUMNS = "user_id, movie_id, rating, ts_epoch"
IS_VALID = "(rating BETWEEN 0 AND 5 AND NOT isnan(rating))"
HAS_VALID_TIMESTAMP = "(ts_epoch BETWEEN 0 AND 253402300799)"
RATED_AT = (
    f"make_timestamp(CASE WHEN {HAS_VALID_TIMESTAMP} THEN ts_epoch END * 1000000)"
)
RELEASE_YEAR = r"TRY_CAST(regexp_extract(title, '\(([0-9]{4})\)$', 1) AS INTEGER)"
TITLE_WITHOUT_YEAR = r"regexp_replace(title, '\([0-9]{4}\)$', '')"

VALID_CTE = f"valid AS (SELECT * FROM ratings WHERE {IS_VALID})"
RATED_CTE = (
    f"{VALID_CTE}, rated AS (SELECT * FROM valid LEFT JOIN movies USING (movie_id))"
)
MOVIE_STATS_CTE = f"""{RATED_CTE},
stats AS (SELECT movie_id, title, count(*) AS n, avg(rating) AS avg_rating FROM rated GROUP BY ALL)
"""
SINGLE_GENRES_CTE = """
single_genres AS (
    SELECT DISTINCT movie_id, trim(piece, ' ') AS genre
    FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS piece FROM movies)
    WHERE trim(piece, ' ') <> '')
"""
EVENTS_CTE = f"events AS (SELECT DISTINCT * FROM rating_feed WHERE {IS_VALID})"


def rmse(prediction: str) -> str:
    return f"sqrt(avg(pow(rating - ({prediction}), 2)))"


def holdout(
    name: str, source: str, salt: str, sample_divisor: int, repetitions: int = 1
) -> str:
    """Build CTE ``name``: ``source`` rows plus ``rep``, ``stratum``, ``drawn`` and ``held_out``."""
    return f"""
{name}_breaks AS (
    SELECT list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1])) AS breaks FROM {source}),
{name}_strata AS (
    SELECT rep::INTEGER AS rep, {COLUMNS},
           greatest(1, len([b FOR b IN breaks IF b < rating]))::INTEGER AS stratum
    FROM {source}, {name}_breaks, generate_series(1, {repetitions}) AS reps(rep)),
{name}_drawn AS (
    SELECT *, row_number() OVER (
               PARTITION BY rep, stratum
               ORDER BY md5(concat_ws(':', 1, '{salt}', rep, user_id, movie_id)),
                        user_id, movie_id, rating, ts_epoch NULLS FIRST
           ) <= ceil(count(*) OVER (PARTITION BY rep, stratum) / {sample_divisor}) AS drawn
    FROM {name}_strata),
{name} AS MATERIALIZED (
    SELECT *, drawn AND bool_or(NOT drawn) OVER (PARTITION BY rep, user_id)
                    AND bool_or(NOT drawn) OVER (PARTITION BY rep, movie_id) AS held_out
    FROM {name}_drawn)
"""


def fit(
    source: str, lam: float | str, scoring_table: str | None = None, name: str = "fit"
) -> str:
    """Build effect CTEs ``<name>_movies`` and ``<name>_users``, and the scoring CTE ``name``."""
    return f"""
{name}_mean AS (SELECT avg(rating) AS mu FROM {source}),
{name}_movies AS (
    SELECT movie_id, count(*) AS n, sum(rating - mu) / (count(*) + {lam}) AS b_i
    FROM {source}, {name}_mean GROUP BY movie_id),
{name}_users AS (
    SELECT user_id, count(*) AS n, sum(rating - mu - b_i) / (count(*) + {lam}) AS b_u
    FROM {source} JOIN {name}_movies USING (movie_id), {name}_mean GROUP BY user_id),
{name} AS (
    SELECT s.*, mu, b_i, b_u, m.n AS n_movie, u.n AS n_user
    FROM {scoring_table or source} AS s
    LEFT JOIN {name}_movies AS m USING (movie_id)
    LEFT JOIN {name}_users AS u USING (user_id), {name}_mean)
"""


def union_effects(name: str = "fit") -> str:
    return f"""(
    SELECT 'movie' AS side, movie_id AS id, n, b_i AS effect FROM {name}_movies
    UNION ALL SELECT 'user', user_id, n, b_u FROM {name}_users)"""


# These CTEs must be appended to a WITH clause that defines ``valid``.
DEV_VALIDATION_CTE = f"""{holdout("outer_split", "valid", "validation", 10)},
dev AS (SELECT {COLUMNS} FROM outer_split WHERE NOT held_out),
validation AS (SELECT {COLUMNS} FROM outer_split WHERE held_out)
"""
TRAIN_TEST_VALIDATION_CTE = f"""{DEV_VALIDATION_CTE}, {holdout("inner_split", "dev", "test", 5)},
train AS (SELECT {COLUMNS} FROM inner_split WHERE NOT held_out),
test AS (SELECT {COLUMNS} FROM inner_split WHERE held_out)
"""
TUNING_SPLITS_CTE = f"{TRAIN_TEST_VALIDATION_CTE}, {holdout('tuning', 'train', 'tune', 5, repetitions=5)}"
REPAIRED_CTE = f"""
reserved AS MATERIALIZED (
    SELECT *, listed AND bool_or(NOT listed) OVER (PARTITION BY user_id)
                     AND bool_or(NOT listed) OVER (PARTITION BY movie_id) AS held_out
    FROM marked),
train AS (SELECT {COLUMNS} FROM reserved WHERE NOT held_out),
test AS (SELECT {COLUMNS} FROM reserved WHERE held_out)
"""
RESERVED_CTE = f"""
marked AS (
    SELECT valid.*, p.user_id IS NOT NULL AS listed
    FROM valid LEFT JOIN (SELECT DISTINCT * FROM probe_pairs) AS p USING (user_id, movie_id)),
{REPAIRED_CTE}
"""


def scores(splits: str, grid: str) -> str:
    """Build CTE ``scores``: fit and test a model per ``rep``, ``lam_movie`` and ``lam_user``."""
    grid_keys = "rep, lam_movie, lam_user"
    return f"""
grid AS ({grid}),
grid_means AS (SELECT rep, avg(rating) AS mu FROM {splits} WHERE NOT held_out GROUP BY rep),
grid_rows AS NOT MATERIALIZED (
    SELECT * FROM {splits} JOIN grid USING (rep) LEFT JOIN grid_means USING (rep)),
grid_movies AS (
    SELECT {grid_keys}, movie_id, sum(rating - mu) / (count(*) + lam_movie) AS b_i
    FROM grid_rows WHERE NOT held_out GROUP BY {grid_keys}, movie_id),
grid_users AS (
    SELECT {grid_keys}, user_id, sum(rating - mu - b_i) / (count(*) + lam_user) AS b_u
    FROM grid_rows JOIN grid_movies USING ({grid_keys}, movie_id)
    WHERE NOT held_out GROUP BY {grid_keys}, user_id),
grid_errors AS (
    SELECT {grid_keys}, count(*) AS n, {rmse("mu + coalesce(b_i, 0) + coalesce(b_u, 0)")} AS rmse
    FROM grid_rows
    LEFT JOIN grid_movies USING ({grid_keys}, movie_id)
    LEFT JOIN grid_users USING ({grid_keys}, user_id)
    WHERE held_out GROUP BY {grid_keys}),
scores AS MATERIALIZED (
    SELECT {grid_keys}, lam_movie AS lam, coalesce(n, 0) AS n, rmse
    FROM grid LEFT JOIN grid_errors USING ({grid_keys}))
"""


PENALTY_GRID = """
    SELECT rep::INTEGER AS rep, quarters / 4 AS lam_movie, quarters / 4 AS lam_user
    FROM generate_series(1, 5) AS reps(rep), generate_series(8, 32) AS steps(quarters)
"""
TUNING_CTE = f"""{TUNING_SPLITS_CTE}, {scores("tuning", PENALTY_GRID)},
chosen AS (SELECT lam FROM scores ORDER BY rmse NULLS LAST, rep, lam LIMIT 1)
"""
CHOSEN_PENALTY = "(SELECT lam FROM chosen)"

# Completes a statement whose WITH clause defines ``valid``.
LEADERBOARD_QUERY = f"""{TUNING_CTE},
{fit("train", 0, "test", "plain")},
{fit("train", CHOSEN_PENALTY, "test", "shrunken")},
{fit("dev", CHOSEN_PENALTY, "validation", "refitted")}
SELECT 1 AS step, 'basic model (train/test)' AS model, 0::DOUBLE AS lam, count(*) AS n,
       {rmse("mu")} AS rmse FROM plain
UNION ALL SELECT 2, 'movie effect (train/test)', 0, count(*), {rmse("mu + b_i")} FROM plain
UNION ALL SELECT 3, 'movie-user effect (train/test)', 0, count(*),
                 {rmse("mu + b_i + b_u")} FROM plain
UNION ALL SELECT 4, 'regularization (train/test)', {CHOSEN_PENALTY}, count(*),
                 {rmse("mu + b_i + b_u")} FROM shrunken
UNION ALL SELECT 5, 'regularization (dev/validation)', {CHOSEN_PENALTY}, count(*),
                 {rmse("mu + b_i + b_u")} FROM refitted
"""
