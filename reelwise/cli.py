"""The command line: one command per job. Each prints its report as JSON lines."""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from reelwise import defaults
from reelwise.operators.factor_model import FactorModel
from reelwise.operators.factorization import Setting
from reelwise.operators.ranking import explode_recommendations
from reelwise.operators.ratings import filter_valid_ratings
from reelwise.plans.all_jobs import STAGES, run_all_jobs
from reelwise.plans.als_job import run_als_job
from reelwise.plans.hybrid_job import run_hybrid_job
from reelwise.plans.loads import LEDGER_COUNT_COLUMNS, RatingFileLoader, load_catalog
from reelwise.plans.release_job import ReleaseRegistry
from reelwise.plans.similarity_job import run_similarity_job
from reelwise.sources.catalog import read_catalog
from reelwise.sources.dataset import SCHEMAS
from reelwise.sources.rating_files import read_ratings
from reelwise.sources.storage import scratch_scope
from reelwise.sources.tables import publish
from reelwise.streaming.ingest import CurrentRatings
from reelwise.streaming.job import create_stream_reader
from reelwise.streaming.model_refresh import ModelRefresh
from reelwise.streaming.monitors import AudienceSizes, DailyModelError, TrendingMovies
from reelwise.streaming.similarity import LiveSimilarities

FEED_JOBS = {
    "ratings": CurrentRatings,
    "trending": TrendingMovies,
    "similarities": LiveSimilarities,
    "audiences": AudienceSizes,
}
FEED_JOBS_WITH_MODEL = {"errors": DailyModelError, "factors": ModelRefresh}

PATH_HELP = {
    "ratings": "a rating CSV file, or a folder of them",
    "history": "the Parquet table of ratings",
    "similarities": "a text folder written by the similarity command",
    "catalog": "the catalogue file",
    "feed": "the folder in which Parquet files of rating events arrive",
    "model": "a model folder written by the als command",
    "output": "the folder to write to",
}


def similarity(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the cosine similarity of every co-rated movie pair to a new text folder."""
    run_similarity_job(spark, args.ratings, args.output)
    return spark.read.text(args.output).selectExpr("count(*) AS n_pairs")


def als(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Tune a factor model and report its held-out RMSE, MAE and mean average precision."""
    return run_als_job(
        spark, args.ratings, _build_param_grid(args), args.save_model, args.checkpoints
    )


def hybrid(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Blend a tuned factor model with neighbourhood predictions and report the held-out errors."""
    return run_hybrid_job(
        spark,
        args.ratings,
        args.similarities,
        _build_param_grid(args),
        args.neighbors,
        args.als_weight,
        args.checkpoints,
    )


def run_all(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the three jobs in order, skipping those that an earlier run into the same folder finished."""
    return run_all_jobs(
        spark, args.ratings, args.output, _build_param_grid(args), args.last_stage
    )


def recommend(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish each user's best unrated movies by a saved model."""
    lists = FactorModel.load(spark, args.model).recommend(
        args.length, read_ratings(spark.read, args.ratings)
    )
    return publish(explode_recommendations(lists), args.output).selectExpr(
        "count(*) AS n_recommendations"
    )


def release(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Retrain on the history and the feed, and publish the better of the new and the given model with its lists."""
    history = filter_valid_ratings(
        spark.read.schema(SCHEMAS["ratings"]).parquet(args.history)
    )
    feed = spark.read.schema(SCHEMAS["rating_events"]).parquet(args.feed)
    releases = ReleaseRegistry(spark, args.output)
    releases.release(
        history,
        feed,
        FactorModel.load(spark, args.model),
        read_catalog(spark, args.catalog),
    )
    return spark.read.parquet(f"{releases.live_folder()}/decision").withColumn(
        "folder", lit(releases.live_folder())
    )


def load_ratings(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the new files of a folder into a typed table, and report the totals of all files loaded so far."""
    ledger = RatingFileLoader(spark, args.output).load(args.ratings)
    return ledger.agg(
        count("*").alias("n_files"),
        *(F.sum(name).alias(name) for name in LEDGER_COUNT_COLUMNS),
    )


def load_movies(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the catalogue file into a table with one title per movie."""
    return load_catalog(spark, args.catalog, args.output, args.separator).selectExpr(
        "count(*) AS n_movies"
    )


def follow(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Bring a streaming job's tables up to date with the feed, continuing where its last run stopped."""
    if args.job in FEED_JOBS:
        job = FEED_JOBS[args.job](spark, args.output)
    elif args.model:
        job = FEED_JOBS_WITH_MODEL[args.job](
            spark, args.output, FactorModel.load(spark, args.model)
        )
    else:
        raise SystemExit(f"The job '{args.job}' needs --model.")
    feed = (
        create_stream_reader(spark).schema(SCHEMAS["rating_events"]).parquet(args.feed)
    )
    if args.every:
        job.start(feed, processingTime=args.every).awaitTermination()
    else:
        job.catch_up(feed)
    return job.result().selectExpr("count(*) AS n_rows")


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""
    parser = argparse.ArgumentParser(
        prog="reelwise", description="Collaborative filtering of movie ratings."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(run: Callable[..., DataFrame], *paths: str) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        for path in paths:
            command.add_argument(path, help=PATH_HELP[path])
        command.set_defaults(run=run)
        return command

    add(similarity, "ratings", "output")
    factor_command = add(als, "ratings")
    blend_command = add(hybrid, "ratings", "similarities")
    for command in (factor_command, blend_command):
        _add_grid_arguments(
            command,
            defaults.GRID_MAX_ITERS,
            defaults.GRID_REG_PARAMS,
            defaults.GRID_RANKS,
        )
        command.add_argument(
            "--checkpoints", help="a folder from which a rerun continues the fits"
        )
    factor_command.add_argument("--save-model", help="a new folder for the best model")
    blend_command.add_argument("--neighbors", type=int, default=defaults.NUM_NEIGHBORS)
    blend_command.add_argument("--als-weight", type=float, default=defaults.ALS_WEIGHT)
    all_command = add(run_all, "ratings", "output")
    _add_grid_arguments(all_command, *([value] for value in Setting()))
    all_command.add_argument("--last-stage", choices=STAGES, default=STAGES[-1])
    add(recommend, "model", "ratings", "output").add_argument(
        "--length", type=int, default=defaults.PAGE_SIZE
    )
    add(release, "history", "feed", "model", "catalog", "output")
    add(load_ratings, "ratings", "output")
    add(load_movies, "catalog", "output").add_argument("--separator", default="|")
    feed_command = add(follow, "feed", "output")
    feed_command.add_argument(
        "--job", required=True, choices=[*FEED_JOBS, *FEED_JOBS_WITH_MODEL]
    )
    feed_command.add_argument("--model", help=PATH_HELP["model"])
    feed_command.add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '1 minute'",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. The master and all other Spark settings come from ``spark-submit``."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName("reelwise").getOrCreate()
    with scratch_scope(spark):
        for row in args.run(spark, args).collect():
            print(json.dumps(row.asDict()))


def _add_grid_arguments(
    command: argparse.ArgumentParser,
    rounds: Sequence,
    reg_params: Sequence,
    ranks: Sequence,
) -> None:
    grid = command.add_argument_group(
        "factor model", "Every combination of these values is cross-validated."
    )
    grid.add_argument(
        "--rounds", type=int, nargs="+", default=rounds, help="default: %(default)s"
    )
    grid.add_argument(
        "--reg-params",
        type=float,
        nargs="+",
        default=reg_params,
        help="default: %(default)s",
    )
    grid.add_argument(
        "--ranks", type=int, nargs="+", default=ranks, help="default: %(default)s"
    )


def _build_param_grid(args: argparse.Namespace) -> list[Setting]:
    return [
        Setting(*values) for values in product(args.rounds, args.reg_params, args.ranks)
    ]
