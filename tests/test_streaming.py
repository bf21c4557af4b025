"""Check that streaming output is independent of batching, restarts, duplicates and arrival order."""

import shutil
from dataclasses import replace
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from riskloom.ml.registry import ModelRegistry
from riskloom.operators.columns import input_types
from riskloom.plans.score import score_requests
from riskloom.queries import streams_sql
from riskloom.queries.ingestion_sql import CSV_DELIVERY_REPORT, VALID_RECORDS
from riskloom.settings import ColumnSettings
from riskloom.sources.tables import read_by_extension, read_table
from riskloom.streaming import monitors, scoring
from riskloom.streaming.deliveries import merge_deliveries
from riskloom.streaming.frequencies import track_frequencies
from riskloom.streaming.live_metrics import track_live_metrics
from riskloom.streaming.runner import StreamOptions, read_stream
from tests.support import assert_same_table, run_duckdb_query


class StreamHarness:
    """Feed each table to a streaming job in two randomly ordered batches, restarting the job between them."""

    def __init__(self, spark, source_dir, work_dir):
        self.spark = spark
        self.source = source_dir
        self.folder = work_dir
        self.output = str(work_dir / "output")
        self.options = StreamOptions(str(work_dir / "checkpoint"))

    def stream(self, table_name):
        (self.folder / table_name).mkdir(exist_ok=True)
        return read_stream(self.spark, str(self.folder / table_name), table_name)

    def deliver(self, table_name, batch_index):
        source_table = pq.read_table(f"{self.source}/{table_name}.parquet")
        shuffled_indices = np.random.default_rng(0).permutation(len(source_table))
        staging_path = self.folder / "draft"
        pq.write_table(
            source_table.take(shuffled_indices[batch_index::2]), staging_path
        )
        staging_path.rename(self.folder / table_name / f"{batch_index}.parquet")

    def deliver_again(self, table_name, file_stem, **overrides):
        """Write a new input file containing a copy of the first delivered row, with column overrides applied."""
        first_row = pq.read_table(self.folder / table_name / "0.parquet").slice(0, 1)
        updated_row = first_row.from_pylist(
            [first_row.to_pylist()[0] | overrides], first_row.schema
        )
        pq.write_table(updated_row, self.folder / table_name / f"{file_stem}.parquet")

    def data_files(self):
        return {
            path
            for root in (self.output, self.options.checkpoint)
            for path in Path(root).rglob("*.parquet")
        }

    def forget_last_commit(self):
        """Delete the latest checkpoint commit to simulate a failure between writing a batch and committing it."""
        commits_dir = Path(self.options.checkpoint, "commits")
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for file_name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / file_name).unlink(missing_ok=True)

    def run(self, start_job, *batches):
        for table_name, batch_index in batches:
            self.deliver(table_name, batch_index)
            start_job(self.output, self.options).finish()
        self.forget_last_commit()
        return start_job(self.output, self.options).finish()

    def check(self, actual_df, sql):
        expected = run_duckdb_query(sql, self.source)
        assert_same_table(actual_df.select(*expected.column_names).toArrow(), expected)


def table_halves(table_name):
    return [(table_name, 0), (table_name, 1)]


@pytest.fixture
def feed(spark, awkward_tables, tmp_path):
    return StreamHarness(spark, awkward_tables, tmp_path)


@pytest.fixture
def baseline(spark, awkward_tables):
    return read_table(spark, awkward_tables, "train_transaction")


def test_prediction_log(feed):
    log_stream = feed.stream("prediction_log")
    actual_df = feed.run(
        lambda *sink_args: scoring.log_predictions(log_stream, *sink_args),
        *table_halves("prediction_log"),
    )
    assert set(log_stream.columns) < set(actual_df.columns)
    feed.check(actual_df, streams_sql.STREAM_PREDICTION_LOG)


@pytest.mark.parametrize("lateness", [None, "30000 days"])
def test_fraud_rate(feed, baseline, lateness):
    feed.options = replace(feed.options, lateness=lateness)
    log_stream = feed.stream("prediction_log").filter("year(logged_at) > 1970")
    actual_df = feed.run(
        lambda *sink_args: monitors.monitor_fraud_rate(
            log_stream, baseline, *sink_args
        ),
        *table_halves("prediction_log"),
    )
    feed.check(
        actual_df, f"FROM ({streams_sql.STREAM_FRAUD_RATE}) WHERE year(log_date) > 1970"
    )


def test_watermark_bounds_state_size(feed):
    log_stream = feed.stream("prediction_log")
    feed.deliver("prediction_log", 0)
    job = scoring.log_predictions(
        log_stream, feed.output, replace(feed.options, lateness="3 days")
    )
    n_logged = job.finish().count()
    assert 0 < job.query.lastProgress.stateOperators[0].numRowsTotal < n_logged / 4


def test_drift_bins_persist_across_restarts(feed, baseline):
    log_stream = feed.stream("prediction_log")
    bins_dir = str(feed.folder / "bins")
    monitors.FrozenBins.load_or_freeze(baseline, bins_dir)
    bins = monitors.FrozenBins.load_or_freeze(baseline.limit(1), bins_dir)
    feed.check(
        feed.run(
            lambda *sink_args: monitors.monitor_drift(log_stream, bins, *sink_args),
            *table_halves("prediction_log"),
        ),
        streams_sql.STREAM_DRIFT,
    )


def test_small_batch_rewrites_only_affected_drift_partition(feed, baseline):
    log_stream = feed.stream("prediction_log")
    bins = monitors.FrozenBins.load_or_freeze(
        baseline, str(feed.folder / "bins"), ["transactionamt", "productcd"]
    )
    feed.deliver("prediction_log", 0)
    monitors.monitor_drift(log_stream, bins, feed.output, feed.options).finish()
    files_before = feed.data_files()
    feed.deliver_again("prediction_log", "late", request_id=-5, productcd="W")
    monitors.monitor_drift(log_stream, bins, feed.output, feed.options).finish()
    assert (
        len(files_before) > 20
        and len({path.parent.name for path in files_before ^ feed.data_files()}) == 1
    )


def test_missing_values(feed, baseline):
    log_stream = feed.stream("prediction_log")
    actual_df = feed.run(
        lambda *sink_args: monitors.monitor_missing_values(
            log_stream, baseline, *sink_args
        ),
        *table_halves("prediction_log"),
    )
    feed.check(actual_df, streams_sql.STREAM_MISSING_VALUES)


@pytest.mark.parametrize("n_slots", [1, 64])
def test_frequency_counts(feed, baseline, n_slots):
    start_job = partial(
        track_frequencies, feed.stream("test_transaction"), baseline, n_slots=n_slots
    )
    actual_df = feed.run(start_job, *table_halves("test_transaction"))
    feed.check(actual_df, streams_sql.STREAM_FREQUENCY_COUNTS)


def test_small_batch_writes_only_changed_counts(feed, baseline):
    transaction_stream = feed.stream("test_transaction")
    feed.deliver("test_transaction", 0)
    track_frequencies(transaction_stream, baseline, feed.output, feed.options).finish()
    files_before = feed.data_files()
    feed.deliver_again("test_transaction", "more", card1=1.0, addr1=2.0, addr2=3.0)
    track_frequencies(transaction_stream, baseline, feed.output, feed.options).finish()
    assert files_before < feed.data_files()
    assert (
        sum(
            pq.read_metadata(path).num_rows for path in feed.data_files() - files_before
        )
        == 3
    )


def test_deliveries_merge_in_any_order_and_rejected_lines_are_quarantined(
    spark, feed, baseline
):
    csv_stream = feed.stream("transaction_csv")
    actual_df = feed.run(
        lambda *sink_args: merge_deliveries(csv_stream, baseline, *sink_args),
        *table_halves("transaction_csv"),
    )
    feed.check(
        actual_df,
        f"SELECT transactionid, isfraud, line_id FROM ({streams_sql.STREAM_MERGE_DELIVERIES})",
    )
    assert input_types(
        read_table(spark, feed.output, "train_transaction")
    ) == input_types(baseline)
    rejection_counts_sql = f"""
        SELECT file_name, outcome AS reason, n_lines AS count FROM ({CSV_DELIVERY_REPORT}) WHERE outcome <> 'good'
        UNION ALL SELECT file_name, 'unlabelled', count(*)
        FROM {VALID_RECORDS} JOIN transaction_csv USING (line_id) WHERE isfraud IS NULL GROUP BY ALL"""
    quarantined_df = read_table(spark, feed.output, "train_transaction_bad_lines")
    feed.check(
        quarantined_df.groupBy("file_name", "reason").count(), rejection_counts_sql
    )


def test_hourly_counts_track_validation_stream_across_restarts(spark, feed):
    request_stream = feed.stream("predict_requests")
    validation_dir = str(feed.folder / "verdicts")
    interval_options = replace(feed.options, interval="200 milliseconds")
    request_totals = []
    for batch_index in (0, 1):
        validation_job = scoring.validate_stream(
            request_stream,
            validation_dir,
            replace(interval_options, checkpoint=f"{validation_dir}-checkpoint"),
        )
        count_job = scoring.count_rejections(
            scoring.read_validation_results(spark, validation_dir),
            feed.output,
            interval_options,
        )
        try:
            feed.deliver("predict_requests", batch_index)
            validation_job.catch_up()
            count_job.catch_up()
            request_totals.append(
                count_job.table().groupBy().sum("n_requests").first()[0]
            )
            assert request_totals[-1] == validation_job.table().count()
        finally:
            validation_job.query.stop()
            count_job.query.stop()
        feed.forget_last_commit()
    assert 0 < request_totals[0] < request_totals[1]
    feed.check(count_job.table(), streams_sql.STREAM_VALIDATE_REQUESTS)


def test_live_metrics_handle_labels_arriving_before_and_after_requests(feed):
    log_stream = feed.stream("prediction_log")
    report_stream = feed.stream("label_reports")
    batches = [
        ("label_reports", 0),
        ("prediction_log", 0),
        ("label_reports", 1),
        ("prediction_log", 1),
    ]
    feed.check(
        feed.run(
            lambda *sink_args: track_live_metrics(
                log_stream, report_stream, *sink_args
            ),
            *batches,
        ),
        streams_sql.STREAM_LIVE_METRICS,
    )


def test_sparse_ids_share_state_rows_and_state_layout_persists_across_restarts(
    spark, small_tables, tmp_path
):
    feed = StreamHarness(spark, small_tables, tmp_path)
    id_spacing = 10**6
    streams = map(feed.stream, ("prediction_log", "label_reports"))
    log_stream, report_stream = (
        df.withColumn("request_id", df.request_id * id_spacing) for df in streams
    )
    feed.deliver("prediction_log", 0)
    feed.deliver("label_reports", 0)
    initial_job = track_live_metrics(
        log_stream, report_stream, feed.output, feed.options, id_spacing=id_spacing
    )
    n_requests = sum(row.n_requests for row in initial_job.finish().collect())
    assert (
        max(
            state.numRowsTotal
            for state in initial_job.query.lastProgress.stateOperators
        )
        < n_requests / 10
    )

    batches = [("prediction_log", 1), ("label_reports", 1)]
    resumed_df = feed.run(
        lambda *sink_args: track_live_metrics(log_stream, report_stream, *sink_args),
        *batches,
    )
    feed.check(resumed_df, streams_sql.STREAM_LIVE_METRICS)


def test_log_stream_supports_custom_label_and_score_column_names(spark, feed, baseline):
    column_settings = ColumnSettings(label="chargeback", score="risk")
    input_dir = str(feed.folder / "renamed")
    read_table(spark, feed.source, "prediction_log").withColumnsRenamed(
        column_settings.renamed
    ).write.parquet(input_dir)
    log_stream = read_stream(spark, input_dir, "prediction_log", names=column_settings)
    actual_df = monitors.monitor_fraud_rate(
        log_stream, baseline, feed.output, feed.options
    ).finish()
    feed.check(actual_df, streams_sql.STREAM_FRAUD_RATE)


def test_rejected_requests_are_quarantined_with_their_bodies(feed):
    request_stream = feed.stream("predict_requests")
    actual_df = feed.run(
        lambda *sink_args: scoring.validate_stream(request_stream, *sink_args),
        *table_halves("predict_requests"),
    )
    rejected_sql = f"FROM {streams_sql.VALIDATION_RESULTS} JOIN predict_requests USING (request_id) WHERE NOT accepted"
    feed.check(
        actual_df.filter("NOT accepted"),
        f"SELECT DISTINCT request_id, body, reasons {rejected_sql}",
    )


def test_scoring_does_not_start_without_a_model(spark, feed):
    with pytest.raises(LookupError):
        scoring.score_stream(
            feed.stream("predict_requests"),
            ModelRegistry(spark, str(feed.folder)),
            feed.output,
            feed.options,
        )
