"""Run halfstar jobs and queries from the command line."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from halfstar import queries
from halfstar.functions.ratings import MAX_RATING, MIN_RATING, has_valid_rating
from halfstar.models.effects import DEFAULT_PENALTY
from halfstar.models.tuning import SELECTION_RULES
from halfstar.operators.sampling import SEED
from halfstar.plans import ingest, promotion, serving, training, upkeep
from halfstar.plans.analysis import AnalysisRun
from halfstar.session import start_session
from halfstar.sources import text
from halfstar.sources.mapping import ColumnMapping
from halfstar.sources.store import Store
from halfstar.sources.tables import read_parquet
from halfstar.streaming.ingest import LEDGER, load_rating_files


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result."""
    args = _build_parser().parse_args(argv)
    if args.run is _describe:
        return _describe(args)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("halfstar").setLevel(logging.INFO)
    args.run(start_session(args.master, dict(args.conf)), args).show(
        args.rows, truncate=60
    )


def get_available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public query functions in ``halfstar.queries``, keyed by name."""
    modules = (
        importlib.import_module(module.name)
        for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
        if not module.name.endswith((".inputs", ".sql"))
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="halfstar", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--conf", type=_setting, action="append", default=[], metavar="KEY=VALUE"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to show"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *positionals: str, **kwargs
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, **kwargs
        )
        subparser.set_defaults(run=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    analyze_parser = add_command(
        "analyze", _analyze, "ratings_path", "movies_path", "output_dir"
    )
    analyze_parser.add_argument(
        "--seed", type=int, default=SEED, help="chooses the holdouts"
    )
    analyze_parser.add_argument(
        "--rule",
        choices=SELECTION_RULES,
        default=SELECTION_RULES[0],
        help="chooses the penalty",
    )
    compare_parser = add_command(
        "compare", _compare, "table_path", "output_dir", "user", "item", "score"
    )
    compare_parser.add_argument("--time", help="the column that orders repeated scores")
    compare_parser.add_argument(
        "--range", type=float, nargs=2, default=(MIN_RATING, MAX_RATING)
    )
    add_command("load", _load, "ratings_path", "movies_path", "output_dir")
    split_parser = add_command(
        "split", _split, "ratings_path", "movies_path", "output_dir"
    )
    split_parser.add_argument(
        "--seed", type=int, default=SEED, help="chooses the holdout"
    )
    add_command("score", _score, "requests_path", "model_dir", "output_dir")
    add_command("store-ratings", _store_ratings, "history_path", "table_dir")
    add_command("merge-feed", _merge_feed, "events_path", "table_dir")
    add_command("store-catalog", _store_catalog, "catalog_path", "catalog_dir")
    add_command("refresh-catalog", _refresh_catalog, "movies_path", "catalog_dir")
    start_parser = add_command("start-model", _start_model, "history_path", "model_dir")
    start_parser.add_argument(
        "--penalty", type=float, default=DEFAULT_PENALTY, help="shrinks the effects"
    )
    add_command("refresh-model", _refresh_model, "events_path", "model_dir")
    add_command("promote", _promote, "history_path", "events_path", "model_dir")
    follow_parser = add_command(
        "follow-files", _follow_files, "landing_dir", "output_dir"
    )
    follow_parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )

    available_queries = dict(sorted(get_available_queries().items()))
    query_help = "\n".join(
        f"{name}\n    {f.__doc__.splitlines()[0]}"
        for name, f in available_queries.items()
    )
    query_parser = add_command(
        "query",
        _query,
        epilog=query_help,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.add_argument("name", choices=available_queries, metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output-dir", help="keep the result, and all that the query stores, here"
    )
    query_parser.add_argument(
        "--every", help="keep a stream running at this interval, such as '1 minute'"
    )
    add_command("describe", _describe).add_argument(
        "name", choices=available_queries, metavar="name"
    )
    return parser


def _setting(argument: str) -> tuple[str, str]:
    key, separator, value = argument.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("a Spark setting is given as KEY=VALUE")
    return key, value


def _analyze(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the full analysis on text files, resuming any incomplete run."""
    paths = (args.ratings_path, args.movies_path, args.output_dir)
    return (
        AnalysisRun(spark, *paths, seed=args.seed, rule=args.rule).run().orderBy("step")
    )


def _compare(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compare the models on any Parquet table, given its user, item and score columns."""
    mapping = ColumnMapping(args.user, args.item, args.score, args.time, *args.range)
    ratings = mapping.ratings(spark.read.parquet(args.table_path))
    return training.compare_models(ratings, args.output_dir).orderBy("step")


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load text files into a typed ratings table enriched with titles and genres."""
    return ingest.load_enriched_ratings(
        spark, args.ratings_path, args.movies_path, args.output_dir
    )


def _split(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load text files and split the ratings into development and validation sets."""
    paths = (args.ratings_path, args.movies_path, args.output_dir)
    return (
        ingest.build_dev_validation(spark, *paths, seed=args.seed)
        .groupBy("subset")
        .count()
    )


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Predict a rating for each request in a Parquet table using a saved model."""
    requests = read_parquet(spark, args.requests_path, "score_requests")
    return serving.score_requests(requests, args.model_dir, args.output_dir)


def _store_ratings(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Initialize the current ratings table from a Parquet table of historical ratings."""
    history = read_parquet(spark, args.history_path, "ratings")
    return upkeep.init_current_ratings(history, args.table_dir)


def _merge_feed(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Upsert a Parquet table of events into the current ratings table."""
    return upkeep.merge_feed(
        read_parquet(spark, args.events_path, "rating_feed"), args.table_dir
    )


def _store_catalog(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Initialize the catalog table from a Parquet table of movies."""
    return upkeep.store_catalog(
        read_parquet(spark, args.catalog_path, "movies"), args.catalog_dir
    )


def _refresh_catalog(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Upsert a catalog release in text format into the catalog table."""
    movies = upkeep.refresh_catalog(spark, args.movies_path, args.catalog_dir)
    return movies.groupBy("status").count()


def _start_model(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fit a model on a Parquet table of ratings and save it for incremental updates."""
    ratings = read_parquet(spark, args.history_path, "ratings").filter(
        has_valid_rating()
    )
    return upkeep.start_model(ratings, args.model_dir, args.penalty).effects()


def _refresh_model(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Update a saved model from a Parquet table of events."""
    events = read_parquet(spark, args.events_path, "rating_feed")
    return upkeep.refresh_model(events, args.model_dir).effects()


def _promote(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Retune on the history and events, and promote the new model if it beats the saved one."""
    history = read_parquet(spark, args.history_path, "ratings").filter(
        has_valid_rating()
    )
    events = read_parquet(spark, args.events_path, "rating_feed")
    return promotion.retrain_and_promote(history, events, args.model_dir)


def _follow_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest each rating text file from a landing directory exactly once."""
    lines = text.stream_lines(spark, args.landing_dir)
    load_rating_files(lines, args.output_dir, args.every).awaitTermination()
    return Store(spark, args.output_dir).read(LEDGER).orderBy("file_name")


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a predefined query on a directory of Parquet tables."""
    query = get_available_queries()[args.name]
    query_params = inspect.signature(query).parameters
    if args.every and not ("every" in query_params and args.output_dir):
        raise SystemExit("--every needs a stream and an --output-dir")
    options = {
        name: getattr(args, name)
        for name in ("output_dir", "every")
        if name in query_params
    }
    result = query(spark, args.data_dir, **options)
    if args.output_dir is None:
        return result
    return Store(spark, f"{args.output_dir}/results").publish(**{args.name: result})[
        args.name
    ]


def _describe(args: argparse.Namespace) -> None:
    """Print the documentation for a predefined query."""
    print(inspect.getdoc(get_available_queries()[args.name]))
