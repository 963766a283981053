"""The command line: train on an export, score with a stored model, ingest uploads, or run a job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.errors import InputError, StorageError
from riskloom.jobs import (
    evaluation,
    experiments,
    explanation,
    ingestion,
    preparation,
    profiling,
    sampling,
    scoring,
    streams,
    training,
)
from riskloom.models.bundle import ModelBundle
from riskloom.models.learners import LEARNERS
from riskloom.operators.oversampling import NEIGHBOR_SEARCHES
from riskloom.plans.publishing import PublishedRun, train_and_publish
from riskloom.plans.training_run import RunSettings
from riskloom.presets import PRESETS, SEED, TARGET
from riskloom.session import build_session
from riskloom.sources.csv_files import load_csv
from riskloom.sources.export_store import ExportStore
from riskloom.sources.folders import Location
from riskloom.sources.inputs import FORMATS, read_visits
from riskloom.sources.releases import Releases
from riskloom.streaming.uploads import ingest_uploads

logger = logging.getLogger(__name__)

_JOB_MODULES = (
    ingestion,
    profiling,
    preparation,
    sampling,
    training,
    experiments,
    evaluation,
    scoring,
    explanation,
    streams,
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the job modules, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    if options.command == "jobs":
        for name, job in jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    try:
        options.run(build_session(options.master), options)
    except (InputError, StorageError) as exc:
        logger.error("%s", exc)
        return 1
    return 0


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    preset = PRESETS[options.preset].predicting(options.target)
    settings = RunSettings(
        preset=replace(
            preset, neighbor_search=options.neighbors or preset.neighbor_search
        ),
        learners=tuple(
            learner for learner in LEARNERS if learner.family in options.models
        ),
        seed=options.seed,
        by_subject=options.by_subject,
    )
    visits = read_visits(spark, options.input, options.format)
    train_and_publish(
        visits, settings, Location(spark, options.output), options.resumable
    ).show(truncate=False)


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    # Disable type inference: the model determines which CSV columns are strings and which are numeric.
    visits = read_visits(spark, options.input, options.format, infer_types=False)
    model_dir = Location(spark, options.model)
    run = PublishedRun.current(model_dir)
    scored_df = (run.winner() if run.exists() else ModelBundle.load(model_dir)).score(
        visits
    )
    Location(spark, options.output).write_parquet(
        scored_df.select("row_id", "score", "prediction")
    )


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    store = ExportStore(Location(spark, options.output))
    ingest_uploads(options.folder, store, interval=options.every).awaitTermination()
    store.ledger().show()


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    declared_schema = StructType.fromDDL(options.types) if options.types else ()
    column_types = {
        field.name: field.dataType.simpleString() for field in declared_schema
    }
    load_csv(options.input, Location(spark, options.output), column_types).printSchema()


def _versions(spark: SparkSession, options: argparse.Namespace) -> None:
    registry = Releases(Location(spark, options.folder))
    removable = (
        registry.removable() if options.keep is None else registry.retire(options.keep)
    )
    for folder in removable:
        print(f"removable  {folder.path}")
    for release in registry.listed():
        print(
            f"published  {release.folder.path}  {release.size} bytes  {release.notes or ''}".rstrip()
        )


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = jobs()[options.job]
    writes_output = "output" in inspect.signature(job).parameters
    result = (
        job(spark, options.data_dir, options.output)
        if writes_output
        else job(spark, options.data_dir)
    )
    if options.output and not writes_output:
        result = Location(spark, options.output).write_parquet(result)
    result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="riskloom", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL; by default spark-submit's, or this machine"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    families = [learner.family for learner in LEARNERS]

    train = commands.add_parser(
        "train", help="rank classifiers on an export, then store and explain the best"
    )
    train.add_argument("input", help="visits with a 0/1 target column")
    train.add_argument(
        "output", help="folder where this run replaces the last as the current one"
    )
    train.add_argument("--format", choices=FORMATS)
    train.add_argument("--preset", choices=PRESETS, default="basic")
    train.add_argument("--target", default=TARGET)
    train.add_argument("--models", nargs="+", choices=families, default=families)
    train.add_argument("--seed", type=int, default=SEED)
    train.add_argument(
        "--by-subject",
        action="store_true",
        help="hold out whole subjects instead of rows",
    )
    train.add_argument(
        "--neighbors",
        choices=NEIGHBOR_SEARCHES,
        help="how oversampling finds them; by default as the preset",
    )
    train.add_argument(
        "--approximate-neighbors",
        dest="neighbors",
        action="store_const",
        const="nearby",
        help="--neighbors nearby",
    )
    train.add_argument(
        "--resumable",
        action="store_true",
        help="keep finished stages, and reuse those found",
    )
    train.set_defaults(run=_train)

    score = commands.add_parser("score", help="score raw visits with a stored model")
    score.add_argument(
        "model",
        help="a model folder, or the output folder of `train` for its current winner",
    )
    score.add_argument("input")
    score.add_argument("output", help="new Parquet folder for the scores")
    score.add_argument("--format", choices=FORMATS)
    score.set_defaults(run=_score)

    ingest = commands.add_parser(
        "ingest", help="load a folder's new CSV exports into a typed visit table"
    )
    ingest.add_argument("folder")
    ingest.add_argument(
        "output", help="folder for the visits, the quarantine and the ledger"
    )
    ingest.add_argument(
        "--every",
        metavar="INTERVAL",
        help='keep watching the folder, for example every "1 minute"',
    )
    ingest.set_defaults(run=_ingest)

    load = commands.add_parser(
        "load", help="publish CSV files with one header as a typed Parquet table"
    )
    load.add_argument("input")
    load.add_argument("output", help="folder that gets the table as its next version")
    load.add_argument(
        "--types",
        help='column types such as "age double, site string"; the others are inferred',
    )
    load.set_defaults(run=_load)

    versions = commands.add_parser(
        "versions", help="list a result's versions and the folders that may be removed"
    )
    versions.add_argument("folder")
    versions.add_argument(
        "--keep", type=int, metavar="N", help="first retire all but the newest N"
    )
    versions.set_defaults(run=_versions)

    run = commands.add_parser("run", help="run a ready-made job over a data folder")
    run.add_argument("job", choices=jobs(), metavar="job")
    run.add_argument("data_dir")
    run.add_argument("--output", help="where the job stores its results")
    run.set_defaults(run=_run_job)

    commands.add_parser("jobs", help="list the ready-made jobs")
    return parser
