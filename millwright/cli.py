"""Command-line interface for the jobs: ``python -m millwright <command> ...``."""

import argparse
import logging
import signal
from collections.abc import Callable, Sequence
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millwright.jobs.etl import build_feature_table
from millwright.jobs.feature_store import FeatureStore, Partitioning
from millwright.jobs.history import TARGET_FILE_BYTES, History
from millwright.jobs.retention import list_superseded_versions
from millwright.jobs.retrain import Retraining, quarantine_and_retrain, retrain_cycle
from millwright.jobs.train import load_features, score_features, train_model
from millwright.ml.forest import DEFAULT_FOREST, ForestSettings
from millwright.ml.matrix import InvalidFeaturesError
from millwright.ml.split import InsufficientLabelsError
from millwright.operators.arrivals import POLL_SECONDS, RETRAIN_THRESHOLD
from millwright.session import build_session
from millwright.sources.csv_export import export_batches
from millwright.sources.literals import create_small_df
from millwright.sources.raw_folder import RawFolder
from millwright.sources.versions import VersionNotFoundError
from millwright.streaming.features import start_live_scoring
from millwright.streaming.ingest import start_ingest
from millwright.streaming.retrain import start_retraining
from millwright.streaming.runner import UNTIL_CAUGHT_UP, Trigger, run_until

_PATHS = {
    "raw_dir": "folder into which collectors move their batches",
    "table_dir": "location of the feature table",
    "model_dir": "location of the saved models",
    "ledger_dir": "location of the record of trained files",
    "history_dir": "location of the ingested readings and rejected lines",
    "readings_dir": "Parquet table of readings",
    "output_dir": "location of the result",
}
_FOREST_OPTIONS = {
    "trees": "number of trees",
    "max_depth": "most levels in a tree",
    "max_bins": "most candidate thresholds per feature",
    "seed": "decides the split and the samples",
    "partitions": "tasks that hold a small training set; a large one takes as many as it needs",
    "max_fit_rows": "fit on a sample of at most this many rows",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Errors that the user can fix print a message and exit with status 1."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("millwright").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"millwright {args.command}"
    )
    try:
        args.run(spark, args)
    except (
        VersionNotFoundError,
        InsufficientLabelsError,
        InvalidFeaturesError,
    ) as error:
        raise SystemExit(str(error)) from error


def _etl(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the feature table from the raw folder."""
    result = build_feature_table(
        spark,
        args.raw_dir,
        args.table_dir,
        args.min_files,
        include_parquet=args.include_parquet,
        archive_dir=args.archive_dir,
    )
    print(result)


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate each CSV batch, write the results as a Parquet table and show counts by status."""
    RawFolder(spark, args.raw_dir).read_csv().verdicts().write.parquet(args.output_dir)
    spark.read.parquet(args.output_dir).groupBy("status").count().orderBy(
        "status"
    ).show()


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append a table of readings to a raw folder as CSV batches."""
    export_batches(spark.read.parquet(args.readings_dir), args.raw_dir)


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train on the feature table, save the model and show its holdout report."""
    run = train_model(
        spark, args.table_dir, args.model_dir, _build_forest_settings(args)
    )
    run.report.show()
    print(run.model_path)


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the feature table with the latest model and write a Parquet table."""
    scores = score_features(load_features(spark, args.table_dir), args.model_dir)
    scores.write.parquet(args.output_dir)


def _retrain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Poll the raw folder once and retrain if enough new files have arrived."""
    print(
        retrain_cycle(
            spark, _build_retraining(args), include_parquet=args.include_parquet
        )
    )


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Watch the raw folder and retrain whenever enough new files have arrived."""
    query = start_retraining(
        spark,
        _build_retraining(args),
        args.history_dir,
        include_parquet=args.include_parquet,
        trigger=_build_trigger(args),
    )
    _await_termination(query)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Watch the raw folder and append each new file to the history."""
    query = start_ingest(
        spark,
        args.raw_dir,
        args.history_dir,
        include_parquet=args.include_parquet,
        archive_dir=args.archive_dir,
        trigger=_build_trigger(args),
    )
    _await_termination(query)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact small files in the history. Safe to run while its stream is active."""
    num_merged = History(spark, args.history_dir).compact(args.target_bytes)
    print(f"Merged {num_merged} files.")


def _quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Quarantine files in the history. An active retraining loop excludes them from its next run."""
    num_quarantined = History(spark, args.history_dir).quarantine(
        _build_quarantine_df(spark, args)
    )
    print(f"Quarantined {num_quarantined} files.")


def _recover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Quarantine files in a stopped retraining loop's history and retrain immediately."""
    quarantine_df = _build_quarantine_df(spark, args)
    print(
        quarantine_and_retrain(quarantine_df, _build_retraining(args), args.history_dir)
    )


def _score_live(spark: SparkSession, args: argparse.Namespace) -> None:
    """Watch the raw folder and score new readings, always with the latest model."""
    partitioning = Partitioning(args.partition_hours, args.machine_buckets)
    store = FeatureStore(spark, args.output_dir, partitioning)
    trigger = _build_trigger(args)
    _await_termination(
        start_live_scoring(spark, args.raw_dir, store, args.model_dir, trigger=trigger)
    )


def _superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List superseded table versions or history files that are no longer read."""
    for path in list_superseded_versions(spark, args.table_dir):
        print(path)


def _build_forest_settings(args: argparse.Namespace) -> ForestSettings:
    return ForestSettings(**{name: getattr(args, name) for name in _FOREST_OPTIONS})


def _build_quarantine_df(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    rows = [(name, args.reason) for name in args.files]
    return create_small_df(spark, rows, "file_name string, reason string")


def _build_retraining(args: argparse.Namespace) -> Retraining:
    paths = args.raw_dir, args.table_dir, args.model_dir, args.ledger_dir
    return Retraining(*paths, args.threshold, _build_forest_settings(args), args.force)


def _build_trigger(args: argparse.Namespace) -> Trigger:
    return UNTIL_CAUGHT_UP if args.once else {"processingTime": f"{args.every} seconds"}


def _await_termination(query: StreamingQuery) -> None:
    """Block until the streaming query terminates or the process receives SIGINT or SIGTERM."""
    stop_event = Event()
    signals = (signal.SIGINT, signal.SIGTERM)
    old_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set()) for signum in signals
    }
    try:
        run_until(query, stop_event)
    finally:
        for signum, handler in old_handlers.items():
            signal.signal(signum, handler)


def _build_parser() -> argparse.ArgumentParser:
    forest_opts = argparse.ArgumentParser(add_help=False)
    for name, help_text in _FOREST_OPTIONS.items():
        default = getattr(DEFAULT_FOREST, name)
        forest_opts.add_argument(
            f"--{name.replace('_', '-')}", type=int, default=default, help=help_text
        )
    force_opts = argparse.ArgumentParser(add_help=False)
    force_opts.add_argument(
        "--force", action="store_true", help="retrain even without new files"
    )
    quarantine_opts = argparse.ArgumentParser(add_help=False)
    quarantine_opts.add_argument(
        "--files", nargs="+", required=True, help="names of raw files"
    )
    quarantine_opts.add_argument(
        "--reason", required=True, help="why they are withdrawn"
    )
    retrain_opts = argparse.ArgumentParser(add_help=False, parents=[forest_opts])
    retrain_opts.add_argument(
        "--threshold", type=int, default=RETRAIN_THRESHOLD, help="new files per run"
    )
    stream_opts = argparse.ArgumentParser(add_help=False)
    stream_opts.add_argument(
        "--every", type=int, default=POLL_SECONDS, help="seconds between polls"
    )
    stream_opts.add_argument(
        "--once", action="store_true", help="stop when there is nothing new"
    )
    parquet_opts = argparse.ArgumentParser(add_help=False)
    parquet_opts.add_argument(
        "--include-parquet", action="store_true", help="read Parquet batches too"
    )
    archive_opts = argparse.ArgumentParser(add_help=False)
    archive_opts.add_argument(
        "--archive-dir", help="move consumed CSV files to this folder"
    )

    parser = argparse.ArgumentParser(prog="millwright")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, path_args: str, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        for path_arg in path_args.split():
            subparser.add_argument(path_arg, help=_PATHS[path_arg])
        subparser.set_defaults(run=handler, force=False)
        return subparser

    etl_parser = add_command(
        "etl", _etl, "raw_dir table_dir", parquet_opts, archive_opts
    )
    etl_parser.add_argument(
        "--min-files", type=int, default=1, help="do nothing with fewer batches"
    )
    add_command("validate", _validate, "raw_dir output_dir")
    add_command("export", _export, "readings_dir raw_dir")
    add_command("train", _train, "table_dir model_dir", forest_opts)
    add_command("score", _score, "table_dir model_dir output_dir")
    retrain_paths = "raw_dir table_dir model_dir ledger_dir"
    add_command(
        "retrain", _retrain, retrain_paths, retrain_opts, parquet_opts, force_opts
    )
    add_command(
        "watch",
        _watch,
        f"{retrain_paths} history_dir",
        retrain_opts,
        parquet_opts,
        stream_opts,
    )
    add_command(
        "ingest",
        _ingest,
        "raw_dir history_dir",
        parquet_opts,
        archive_opts,
        stream_opts,
    )
    compact_parser = add_command("compact", _compact, "history_dir")
    compact_parser.add_argument(
        "--target-bytes", type=int, default=TARGET_FILE_BYTES, help="file size"
    )
    add_command("quarantine", _quarantine, "history_dir", quarantine_opts)
    add_command(
        "recover",
        _recover,
        f"{retrain_paths} history_dir",
        retrain_opts,
        quarantine_opts,
        force_opts,
    )
    live_parser = add_command(
        "score-live", _score_live, "raw_dir model_dir output_dir", stream_opts
    )
    live_parser.add_argument(
        "--partition-hours", type=int, default=24, help="span of one partition"
    )
    live_parser.add_argument(
        "--machine-buckets", type=int, default=1, help="partitions per span"
    )
    add_command("superseded", _superseded, "table_dir")
    return parser
