"""End-to-end tests for batch job outputs, failure recovery and idempotency.

The input text files are synthetic and include malformed lines.
"""

import logging

import pytest

from halfstar import cli
from halfstar.functions.ratings import has_valid_rating
from halfstar.models.effects import EffectsModel
from halfstar.plans import ingest, promotion, upkeep
from halfstar.plans.analysis import AnalysisRun
from halfstar.queries import overview, selection, splits
from halfstar.sources.store import Commit, Store
from halfstar.sources.tables import SCHEMAS, read_table
from tests.comparison import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    collect_sorted_values,
)
from tests.data import (
    add_file,
    make_event,
    make_df,
    make_edge_case_tables,
    make_ratings_df,
    write_lines,
)
from tests.statements import SQL_STATEMENTS

VALID_RATINGS = [
    (
        user,
        movie,
        1 + (user % 3 + movie % 4 + user * movie % 3) / 2,
        1_600_000_000 + user,
    )
    for user in range(60)
    for movie in range(user % 17 + 1)
]
INVALID_RATING_LINES = ["", "user::movie::rating::time", "1::2::NA::3"]


@pytest.fixture
def text_files(tmp_path):
    rating_lines = [
        "::".join(map(str, row)) for row in VALID_RATINGS
    ] + INVALID_RATING_LINES
    write_lines(tmp_path / "ratings" / "a.txt", rating_lines[::2])
    write_lines(tmp_path / "ratings" / "b.txt", rating_lines[1::2])
    movie_lines = [
        f"{movie}::Film {movie} (199{movie % 3})::Drama" for movie in range(15)
    ] + ["?::x::y"]
    return str(tmp_path / "ratings"), write_lines(tmp_path / "movies.txt", movie_lines)


def inject_failure_after_write(monkeypatch, table_name):
    """Patch ``Commit.write`` to raise ``InterruptedError`` right after writing the given table."""
    original_write = Commit.write

    def write_then_fail(commit, name, *args, **options):
        result = original_write(commit, name, *args, **options)
        if name == table_name:
            raise InterruptedError
        return result

    monkeypatch.setattr(Commit, "write", write_then_fail)


def test_load_accounts_for_every_line_and_is_idempotent(spark, text_files, tmp_path):
    store = Store(spark, str(tmp_path / "out"))
    for _ in range(2):
        cli.main(["load", *text_files, store.path])
    expected = [
        (
            *row,
            *(
                (f"Film {row[1]} (199{row[1] % 3})", "Drama")
                if row[1] < 15
                else (None, None)
            ),
        )
        for row in VALID_RATINGS
    ]
    assert collect_sorted_rows(store.read("rated")) == expected
    assert collect_sorted_values(store.read("rejected_rating_lines"), "line") == sorted(
        INVALID_RATING_LINES
    )
    assert collect_sorted_rows(store.read("rejected_movie_lines")) == [
        ("movies.txt", "?::x::y", "bad_id")
    ]


def test_text_file_split_matches_typed_table_split(spark, text_files, tmp_path):
    add_file(tmp_path, "ratings", VALID_RATINGS)
    store = Store(spark, str(tmp_path / "out"))
    subsets = ingest.build_dev_validation(spark, *text_files, store.path)
    expected = run_sql(splits.VALIDATION_HOLDOUT_SQL, str(tmp_path))
    assert_same_rows(subsets.drop("title", "genres"), expected)
    assert store.read("dev").count() + store.read("validation").count() == len(
        VALID_RATINGS
    )


def test_preparation_quarantines_invalid_ratings(spark, odd_dir, odd_movies, tmp_path):
    ratings = read_table(spark, odd_dir, "ratings")
    store = Store(spark, str(tmp_path))
    prepared = ingest.build_prepared_ratings(ratings, odd_movies, store.path)
    assert prepared.count() + store.read("rejected_ratings").count() == ratings.count()
    assert (
        store.read("title_check").first().n_matching
        == prepared.dropna(subset="year").count()
    )


def test_exploration_report_uses_only_dev_set(spark, odd_dir, tmp_path):
    store = Store(spark, str(tmp_path / "report"))
    overview.exploration_report(spark, odd_dir, store.path)
    dev = run_sql(
        f"FROM ({splits.VALIDATION_HOLDOUT_SQL}) WHERE subset = 'dev'", odd_dir
    )
    add_file(tmp_path, "ratings", [tuple(row.values()) for row in dev.to_pylist()])
    add_file(tmp_path, "movies", make_edge_case_tables()["movies"])
    table_names = [name for name in SQL_STATEMENTS if store.has(name)]
    assert len(table_names) == 11
    for name in table_names:
        assert_same_rows(store.read(name), run_sql(SQL_STATEMENTS[name], str(tmp_path)))


def test_interrupted_analysis_resumes_from_incomplete_stage(
    spark, text_files, tmp_path, monkeypatch, caplog, capsys
):
    analysis = AnalysisRun(spark, *text_files, str(tmp_path / "out"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure_after_write(patch, "scores")
        analysis.run()
    with caplog.at_level(logging.INFO, "halfstar"):
        caplog.clear()
        cli.main(["analyze", *text_files, analysis.output_dir])

    executed_stages = [
        record.args[0] for record in caplog.records if record.msg.startswith("Running")
    ]
    assert executed_stages == ["tuning", "model", "leaderboard"]
    assert "regularization (dev/validation)" in capsys.readouterr().out
    add_file(tmp_path, "ratings", VALID_RATINGS)
    assert_same_rows(
        analysis.run(), run_sql(selection.MODEL_LEADERBOARD_SQL, str(tmp_path))
    )
    histograms = analysis.stage("training").read("histograms")
    assert_same_rows(
        histograms, run_sql(SQL_STATEMENTS["training_report"], str(tmp_path))
    )
    assert (
        analysis.stage("training").read("prepared_preview").filter("year > 0").count()
        == 6
    )
    assert analysis.stage("tuning").read("scores").count() == 125
    model = EffectsModel.load(spark, analysis.stage("model").path)
    expected = run_sql(selection.FINAL_MODEL_SQL, str(tmp_path))
    assert_same_rows(model.effects(), expected.drop_columns(["mu", "lam"]))
    with pytest.raises(ValueError, match="other settings"):
        AnalysisRun(spark, *text_files, analysis.output_dir, seed=2).run()


def test_interrupted_save_leaves_no_loadable_model(
    spark, odd_ratings, tmp_path, monkeypatch
):
    inject_failure_after_write(monkeypatch, "users")
    with pytest.raises(InterruptedError):
        EffectsModel.fit(odd_ratings).save(str(tmp_path))
    with pytest.raises(FileNotFoundError):
        EffectsModel.load(spark, str(tmp_path))


def test_incremental_merge_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    base_epoch = make_event(0, 0, 0, 0, second=0)[4]
    history = make_ratings_df(
        spark,
        [(1, 1, 1.0, base_epoch), (1, 2, 1.0, base_epoch), (1, 3, 1.0, base_epoch)],
    )
    first_batch = [
        make_event(5, 1, 1, 2.0, 0),
        make_event(6, 1, 2, 2.0, 0, delay=1),
        make_event(7, 1, 3, 9.0, 50),
    ]
    second_batch = [
        make_event(4, 1, 1, 5.0, 0),
        make_event(8, 2, 1, 3.0, 0),
        *first_batch,
    ]
    first_batch, second_batch = (
        make_df(spark, rows, SCHEMAS["rating_feed"])
        for rows in (first_batch, second_batch)
    )
    store = Store(spark, str(tmp_path))

    upkeep.init_current_ratings(history, store.path)
    rows_before_failure = collect_sorted_rows(
        upkeep.merge_feed(first_batch, store.path)
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure_after_write(patch, "current_changes")
        upkeep.merge_feed(second_batch, store.path)
    assert (
        collect_sorted_rows(upkeep.CURRENT_RATINGS.read(store)) == rows_before_failure
    )

    upkeep.merge_feed(second_batch, store.path)
    assert collect_sorted_rows(
        upkeep.merge_feed(second_batch, store.path).drop("ts_epoch")
    ) == [
        (1, 1, 2.0, 5),
        (1, 2, 1.0, None),
        (1, 3, 1.0, None),
        (2, 1, 3.0, 8),
    ]
    assert collect_sorted_rows(store.read(upkeep.REJECTED_EVENTS), "event_id") == [(7,)]


def test_better_candidate_is_promoted_only_after_run_completes(
    spark, tmp_path, monkeypatch
):
    history = make_ratings_df(spark, VALID_RATINGS)
    model_dir = str(tmp_path)
    low_rating_rows = [
        make_event(user, user, 99, 0.5, second=user) for user in range(50)
    ]
    events = make_df(spark, low_rating_rows, SCHEMAS["rating_feed"])
    EffectsModel.fit(history).save(model_dir)
    monkeypatch.setattr(promotion, "split_and_tune", lambda ratings: (None, 2.0))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure_after_write(patch, "users")
        promotion.retrain_and_promote(history, events, model_dir)
    assert EffectsModel.load(spark, model_dir).lam == 5

    comparison = promotion.retrain_and_promote(history, events, model_dir)
    assert collect_sorted_rows(comparison.drop("rmse")) == [
        ("candidate", 2, len(VALID_RATINGS) + 40, 10, 0, True),
        ("current", 5, len(VALID_RATINGS), 10, 10, False),
    ]
    assert EffectsModel.load(spark, model_dir).lam == 2


def test_catalog_upsert_is_idempotent(spark, tmp_path):
    existing_movies = [(1, "Same", None), (2, "Old", "Drama"), (3, "Gone", "Drama")]
    release_path = write_lines(
        tmp_path / "release.txt", ["1::Same", "2::New::Drama", "4::Fresh::", "x"]
    )
    catalog_dir = str(tmp_path / "catalog")
    upkeep.store_catalog(
        make_df(spark, existing_movies, SCHEMAS["movies"]), catalog_dir
    )
    expected_movies = [
        (1, "Same", None),
        (2, "New", "Drama"),
        (3, "Gone", "Drama"),
        (4, "Fresh", ""),
    ]
    for statuses in (
        "unchanged updated absent inserted",
        "unchanged unchanged absent unchanged",
    ):
        expected = [
            (*movie, status) for movie, status in zip(expected_movies, statuses.split())
        ]
        assert (
            collect_sorted_rows(
                upkeep.refresh_catalog(spark, release_path, catalog_dir)
            )
            == expected
        )
    assert collect_sorted_rows(
        Store(spark, catalog_dir).read("rejected_lines"), "line"
    ) == [("x",)]


def test_refresh_with_overlapping_batches_matches_full_refit(
    spark, odd_dir, odd_ratings, tmp_path
):
    feed = read_table(spark, odd_dir, "rating_feed")
    model_dir = str(tmp_path)
    upkeep.start_model(odd_ratings, model_dir, lam=3)
    upkeep.refresh_model(feed.filter("event_id < 300"), model_dir)
    refreshed = upkeep.refresh_model(feed.filter("event_id > 100"), model_dir)
    events = feed.distinct().filter(has_valid_rating()).select(*odd_ratings.columns)
    assert_same_rows(
        refreshed.effects(), EffectsModel.fit(odd_ratings.union(events), 3).effects()
    )
    with pytest.raises(FileExistsError):
        upkeep.start_model(odd_ratings, model_dir)


def test_cli_writes_query_result(spark, odd_dir, tmp_path):
    cli.main(["query", "rating_distribution", odd_dir, "--output-dir", str(tmp_path)])
    actual = Store(spark, f"{tmp_path}/results").read("rating_distribution")
    assert_same_rows(actual, run_sql(SQL_STATEMENTS["rating_distribution"], odd_dir))
