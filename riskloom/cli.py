"""Command-line interface. Run ``python -m riskloom --help``, or pass ``__main__.py`` to ``spark-submit``."""

import argparse
import logging
import os
import tomllib
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from riskloom.ml.registry import STAGES
from riskloom.operators.columns import with_standard_names
from riskloom.operators.identity import join_identity
from riskloom.plans import (
    evaluate,
    experiments,
    ingest,
    monitor,
    preprocess,
    release,
    score,
    shadow,
    train,
)
from riskloom.plans.labels import LabelledLog
from riskloom.plans.project import RAW_TABLES, Project, RawTables
from riskloom.queries.catalogue import get_all_reports
from riskloom.session import build_session, local_session
from riskloom.settings import Settings
from riskloom.sources.tables import read_raw
from riskloom.streaming import monitors, scoring
from riskloom.streaming.deliveries import merge_deliveries
from riskloom.streaming.live_metrics import track_live_metrics
from riskloom.streaming.runner import StreamOptions, read_stream


def _load_settings(args: argparse.Namespace) -> Settings:
    settings = (
        Settings.from_toml(args.settings.read_text()) if args.settings else Settings()
    )
    for assignment in args.set:
        name, _, raw_value = assignment.partition("=")
        section, _, key = name.partition(".")
        try:
            value = tomllib.loads(f"value = {raw_value}")["value"]
        except tomllib.TOMLDecodeError:
            value = raw_value
        settings = settings.override(**{section: {key: value}})
    return settings


def _get_raw_tables(args: argparse.Namespace) -> RawTables | None:
    return args.raw and RawTables.in_folder(args.raw, args.format, args.multiline)


def _gate_exit_code(gate_result: DataFrame) -> int:
    gate_result.show(truncate=False)
    return 0 if gate_result.first().should_deploy else 1


def _ingest(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    _, bad_records = ingest.ingest_files(spark, args.files, args.output, args.table)
    bad_records.groupBy("reason").count().show(truncate=False)


def _preprocess(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> None:
    preprocess.refresh_tables(spark, _get_raw_tables(args), args.project, settings)


def _train(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    train.run_summary(
        spark, train.train_model(spark, _get_raw_tables(args), args.project, settings)
    ).show(truncate=False)


def _read_dataset(
    spark: SparkSession, transactions_path: str, identity_path: str
) -> tuple[DataFrame, DataFrame]:
    return read_raw(spark, transactions_path, "train_transaction"), read_raw(
        spark, identity_path, "train_identity"
    )


def _evaluate(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> int:
    holdout_name, *paths = args.holdout or [None]
    if holdout_name:
        holdout = join_identity(*_read_dataset(spark, *paths))
        metrics, _ = evaluate.evaluate_holdout(
            holdout, holdout_name, args.project, args.version, args.threshold
        )
    else:
        metrics = evaluate.evaluate_model(
            spark, args.project, args.version, args.threshold
        )
    metrics.show(truncate=False)
    if not args.previous:
        return 0
    current_path = args.project.metrics(metrics.first().model_version, holdout_name)
    return _gate_exit_code(
        evaluate.compare_records(
            spark, current_path, args.previous, settings.decision.min_gain
        )
    )


def _release(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> int:
    return _gate_exit_code(
        release.release(spark, _get_raw_tables(args), args.project, args.name, settings)
    )


def _sweep(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    overrides = tomllib.loads(args.runs.read_text())
    experiments.parameter_sweep(
        spark.read.parquet(args.project.prepared), overrides, args.output, settings
    ).show()


def _list_versions(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> None:
    registry = args.project.registry(spark)
    registry.catalogue().drop("feature_names").show(
        len(registry.versions()), truncate=False
    )


def _set_stage(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> None:
    args.project.registry(spark).set_stage(args.version, args.stage)


def _score_table(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> None:
    tables = _read_dataset(spark, args.transactions, args.identity)
    registry = args.project.registry(spark)
    version = args.version or registry.serving()
    score.score_transactions(
        *tables, registry, args.output, version, args.threshold, args.with_inputs
    )


def _score_requests(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> None:
    requests = read_raw(spark, args.requests, "predict_requests")
    registry = args.project.registry(spark)
    score.score_requests(
        requests,
        registry,
        args.output,
        args.version or registry.serving(),
        args.threshold,
    )


def _shadow(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    log = read_raw(spark, args.log, "prediction_log")
    reports = read_raw(spark, args.reports, "label_reports")
    registry = args.project.registry(spark)
    _, comparison = shadow.shadow_score(
        log, reports, registry, args.version, args.output, settings.decision.min_gain
    )
    comparison.show(truncate=False)


def _merge_deliveries(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> None:
    lines = read_stream(spark, args.inbox, "transaction_csv")
    labelled = read_raw(spark, args.labelled, "train_transaction")
    merge_deliveries(
        lines, labelled, args.output, StreamOptions(args.checkpoint, args.interval)
    ).finish()


def _score_stream(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> None:
    requests = read_stream(spark, args.inbox, "predict_requests")
    registry = args.project.registry(spark)
    options = StreamOptions(args.checkpoint, args.interval, args.lateness)
    if args.version:
        job = scoring.score_stream(
            requests, registry, args.output, options, args.version
        )
    else:
        job = scoring.score_stream_with_rollout(
            requests, registry, args.output, options
        )
    job.query.awaitTermination()


def _watch(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    log = read_stream(spark, args.inbox, "prediction_log", names=settings.columns)
    baseline = with_standard_names(
        read_raw(spark, args.baseline, "train_transaction"), settings.columns
    )
    options = StreamOptions(args.checkpoint, args.interval, args.lateness)
    if args.report == "drift":
        bins = monitors.FrozenBins.load_or_freeze(baseline, f"{args.checkpoint}/bins")
        job = monitors.monitor_drift(log, bins, args.output, options, settings.drift)
    elif args.report == "fraud-rate":
        job = monitors.monitor_fraud_rate(
            log, baseline, args.output, options, settings.decision.threshold
        )
    else:
        job = monitors.monitor_missing_values(log, baseline, args.output, options)
    job.query.awaitTermination()


def _live_metrics(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> None:
    log = read_stream(spark, args.log_inbox, "prediction_log", names=settings.columns)
    reports = read_stream(
        spark, args.label_inbox, "label_reports", names=settings.columns
    )
    options = StreamOptions(args.checkpoint, args.interval)
    job = track_live_metrics(
        log, reports, args.output, options, settings.decision.threshold, args.id_spacing
    )
    job.query.awaitTermination()


def _merge_labels(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> None:
    labelled_log = LabelledLog(spark, args.stored_log)
    if args.log:
        labelled_log.add(read_raw(spark, args.log, "prediction_log"))
    labelled_log.merge_reports(read_raw(spark, args.reports, "label_reports"))


def _monitor(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    limits = {"max_columns": args.max_columns, "baseline_rows": args.baseline_rows}
    paths = args.baseline, args.current, args.output
    drift = monitor.monitor(
        spark, *paths, settings=settings.drift, names=settings.columns, **limits
    )
    drift.filter("drifted").show(drift.count(), truncate=False)


def _report(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    if settings != Settings():
        raise ValueError("the ready-made reports have fixed settings")
    result = get_all_reports()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskloom", description="Fraud-risk jobs on Apache Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="job")

    def add_command(
        name: str, handler: Callable, description: str, positionals: str
    ) -> argparse.ArgumentParser:
        job = commands.add_parser(name, help=description, description=description)
        job.set_defaults(run=handler)
        job.add_argument(
            "--settings",
            type=Path,
            help="a TOML file that overrides the default settings",
        )
        job.add_argument(
            "--set",
            action="append",
            default=[],
            metavar="SECTION.NAME=VALUE",
            help="one more override",
        )
        for positional in positionals.split():
            job.add_argument(
                positional, type=Project if positional == "project" else str
            )
        return job

    def add_raw_args(job: argparse.ArgumentParser, required: bool = True) -> None:
        job.add_argument(
            "--raw", required=required, help="the folder with the four raw tables"
        )
        job.add_argument("--format", choices=("parquet", "csv"), default="parquet")
        job.add_argument(
            "--multiline",
            action=argparse.BooleanOptionalAction,
            help="whether CSV values hold line breaks; saying so saves the pass that finds out",
        )

    def add_model_args(
        job: argparse.ArgumentParser, default: str = "the deployed one, else the latest"
    ) -> None:
        job.add_argument("--version", help=f"a model version; by default {default}")
        job.add_argument(
            "--threshold",
            type=float,
            help="by default the one that the model was trained with",
        )

    def add_stream_args(
        job: argparse.ArgumentParser, include_lateness: bool = True
    ) -> None:
        job.add_argument("checkpoint")
        job.add_argument(
            "--interval",
            help="keep running with batches this far apart, such as '1 minute'",
        )
        if include_lateness:
            job.add_argument(
                "--lateness",
                help="forget request ids after this long, such as '7 days'",
            )

    job = add_command(
        "ingest", _ingest, "turn delivered CSV files into a typed table", "files output"
    )
    job.add_argument("--table", choices=RAW_TABLES, default=RAW_TABLES[0])

    add_raw_args(
        add_command(
            "preprocess", _preprocess, "join, fill and encode the raw tables", "project"
        )
    )
    add_raw_args(
        add_command("train", _train, "train and register a model version", "project"),
        required=False,
    )
    add_raw_args(
        add_command(
            "release",
            _release,
            "train, and deploy if better; exits with 1 if not",
            "project name",
        )
    )

    job = add_command(
        "evaluate", _evaluate, "measure a version on its held-out rows", "project"
    )
    add_model_args(job, "the latest")
    job.add_argument(
        "--holdout",
        nargs=3,
        metavar=("NAME", "TRANSACTIONS", "IDENTITY"),
        help="other labelled rows",
    )
    job.add_argument(
        "--previous",
        help="an earlier metrics record; exits with 1 unless this version beats it",
    )

    job = add_command(
        "sweep", _sweep, "compare training runs on one split", "project output"
    )
    job.add_argument(
        "runs", type=Path, help="a TOML file with one table of overrides per run"
    )

    add_command("versions", _list_versions, "list the registered versions", "project")

    job = add_command(
        "stage", _set_stage, "deploy, stage or archive a version", "project version"
    )
    job.add_argument("stage", choices=STAGES)

    job = add_command(
        "score-table",
        _score_table,
        "score transactions",
        "project transactions identity output",
    )
    add_model_args(job)
    job.add_argument(
        "--with-inputs",
        action="store_true",
        help="keep the monitored fields, to serve as a baseline",
    )

    add_model_args(
        add_command(
            "score-requests",
            _score_requests,
            "score raw requests",
            "project requests output",
        )
    )

    add_command(
        "shadow",
        _shadow,
        "compare a version with those that served",
        "project version log reports output",
    )

    job = add_command(
        "merge-deliveries",
        _merge_deliveries,
        "upsert arriving CSV records",
        "labelled inbox output",
    )
    add_stream_args(job, include_lateness=False)

    job = add_command(
        "score-stream",
        _score_stream,
        "score requests as they arrive",
        "project inbox output",
    )
    add_stream_args(job)
    job.add_argument(
        "--version", help="keep to this version instead of following deployments"
    )

    job = add_command(
        "watch",
        _watch,
        "keep a daily report on the arriving log current",
        "baseline inbox output",
    )
    add_stream_args(job)
    job.add_argument(
        "--report", choices=("drift", "fraud-rate", "missing-values"), default="drift"
    )

    job = add_command(
        "live-metrics",
        _live_metrics,
        "keep precision and recall current",
        "log_inbox label_inbox output",
    )
    add_stream_args(job, include_lateness=False)
    job.add_argument(
        "--id-spacing",
        type=int,
        default=1,
        help="the usual distance between neighbouring request ids",
    )

    job = add_command(
        "merge-labels",
        _merge_labels,
        "upsert late labels into the stored log",
        "stored_log reports",
    )
    job.add_argument("--log", help="prediction log rows to store first")

    job = add_command(
        "monitor",
        _monitor,
        "write the drift, quality and target reports",
        "baseline current output",
    )
    job.add_argument(
        "--max-columns",
        type=int,
        help="cover only this many columns, priority ones first",
    )
    job.add_argument(
        "--baseline-rows", type=int, help="compare with a sample of the baseline"
    )

    job = add_command(
        "report", _report, "run a ready-made report; its --help lists them", ""
    )
    reports = job.add_subparsers(required=True, dest="name", metavar="name")
    for name, report in get_all_reports().items():
        report_parser = reports.add_parser(
            name, help=report.__doc__.splitlines()[0].replace("%", "%%")
        )
        report_parser.add_argument("data", help="the folder with the Parquet tables")
        report_parser.add_argument(
            "--output",
            help="write the result as Parquet instead of showing its first rows",
        )
    return parser


def _get_spark_session() -> SparkSession:
    """Return the ``spark-submit`` session if its JVM gateway port is set, otherwise a local session."""
    return (
        build_session()
        if "PYSPARK_GATEWAY_PORT" in os.environ
        else local_session(os.cpu_count())
    )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job and return its exit status."""
    args = _build_parser().parse_args(argv)
    settings = _load_settings(args)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    return args.run(spark or _get_spark_session(), args, settings) or 0
