"""Shadow scoring: evaluate a candidate model on requests served by other versions."""

from pyspark.sql import DataFrame

from riskloom.ml.registry import ModelRegistry
from riskloom.operators.frames import (
    aggregate,
    add_missing_key_rows,
    deduplicate_by_key,
)
from riskloom.operators.labels import (
    apply_reports,
    get_latest_reports,
    with_label_source,
)
from riskloom.operators.metrics import measure
from riskloom.operators.versions import with_promotion_decision
from riskloom.runtime import hint_shuffle_join
from riskloom.schema import LABEL, LOGGED_INPUTS, REQUEST_KEY, SCORE, VERSION
from riskloom.sources.tables import table_path, write_parquet


def _compare_with_served_versions(scores: DataFrame, min_gain: float) -> DataFrame:
    stack_expr = f"stack(2, FALSE, served_probability, TRUE, candidate_probability) AS (is_candidate, {SCORE})"
    metrics = measure(
        scores.selectExpr("served_version", LABEL, stack_expr),
        ["served_version", "is_candidate"],
    )
    metric_pairs = aggregate(
        metrics,
        ["served_version"],
        n_labelled="max(n_labelled)",
        previous_ap="max(average_precision) FILTER (WHERE NOT is_candidate)",
        current_ap="max(average_precision) FILTER (WHERE is_candidate)",
    )
    decisions = with_promotion_decision(
        add_missing_key_rows(
            metric_pairs, scores.select("served_version").distinct(), ["n_labelled"]
        ),
        min_gain,
    )
    return decisions.withColumnsRenamed(
        {"previous_ap": "served_ap", "current_ap": "candidate_ap"}
    )


def shadow_score(
    log: DataFrame,
    reports: DataFrame,
    registry: ModelRegistry,
    version: str,
    output: str,
    min_gain: float = 0.005,
) -> tuple[DataFrame, DataFrame]:
    """Score each logged request with ``version`` and evaluate it for promotion against every served version.

    Fields absent from the log are treated as missing, and reported labels override logged ones.
    Overwrites and returns ``scores.parquet`` and ``comparison.parquet`` in ``output``, with no other side effects.
    """
    requests = with_label_source(
        deduplicate_by_key(log, REQUEST_KEY)
    ).withColumnsRenamed({VERSION: "served_version", SCORE: "served_probability"})
    served_columns = [REQUEST_KEY, "served_version", "served_probability", LABEL]
    provenance_columns = ["label_source", "reported_at"]
    inputs = requests.select(
        *served_columns,
        *provenance_columns,
        *(name for name in LOGGED_INPUTS if name in log.columns),
    )
    scored = registry.load(version).probabilities(
        inputs, [*served_columns, *provenance_columns]
    )
    labelled = apply_reports(scored, hint_shuffle_join(get_latest_reports(reports)))
    score_pairs = labelled.selectExpr(
        *served_columns, f"{SCORE} AS candidate_probability"
    )
    scores = write_parquet(score_pairs, table_path(output, "scores"))
    return scores, write_parquet(
        _compare_with_served_versions(scores, min_gain),
        table_path(output, "comparison"),
    )
