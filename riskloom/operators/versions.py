"""Compare each model version with its predecessor. Versions are numeric strings, ordered as integers."""

from pyspark.sql import DataFrame, Row

from riskloom.functions.sqltext import literal, literals
from riskloom.operators.frames import aggregate, with_columns
from riskloom.operators.metrics import is_flagged
from riskloom.runtime import broadcast_if_small, checkpoint_with_count
from riskloom.schema import KEY, LABEL, VERSION

ACTIVE_STAGES = ("None", "Staging", "Production")

# This unpartitioned window only runs over tables with one row per version.
_VERSION_WINDOW = f"OVER (ORDER BY CAST({VERSION} AS BIGINT))"


def get_latest_active_version(versions: DataFrame) -> Row:
    """Return the row of the highest non-archived version."""
    active = with_columns(
        versions.filter(f"stage IN ({literals(ACTIVE_STAGES)})"),
        _number=f"CAST({VERSION} AS BIGINT)",
    )
    latest = active.orderBy("_number", ascending=False).drop("_number").first()
    if latest is None:
        raise LookupError(
            f"no model version is in one of the stages {', '.join(ACTIVE_STAGES)}"
        )
    return latest


def with_promotion_decision(metric_pairs: DataFrame, min_gain: float) -> DataFrame:
    """Add ``delta`` and ``should_deploy`` from ``current_ap`` and ``previous_ap``. ``min_gain`` is absolute."""
    delta = "current_ap - previous_ap"
    return with_columns(
        metric_pairs,
        delta=delta,
        should_deploy=f"coalesce({delta} >= {literal(float(min_gain))}, FALSE)",
    )


def evaluate_promotions(metrics: DataFrame, min_gain: float) -> DataFrame:
    """Evaluate each version after the first against its predecessor, given one metrics row per version."""
    metric_pairs = metrics.selectExpr(
        VERSION,
        f"lag({VERSION}) {_VERSION_WINDOW} AS previous_version",
        "average_precision AS current_ap",
        f"lag(average_precision) {_VERSION_WINDOW} AS previous_ap",
    )
    return with_promotion_decision(
        metric_pairs.filter("previous_version IS NOT NULL"), min_gain
    )


def count_decision_changes(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Count decision changes between consecutive versions on the same transactions, per version and label.

    Each row is stacked into two comparisons, once as the newer and once as the older version, so a single
    aggregation replaces a self-join. Duplicate rows count once, using their maximum score and label.
    """
    adjacent_versions, n_versions = checkpoint_with_count(
        scored.select(VERSION)
        .distinct()
        .selectExpr(
            VERSION,
            f"lag({VERSION}) {_VERSION_WINDOW} AS before",
            f"lead({VERSION}) {_VERSION_WINDOW} AS after",
        )
    )
    stacked = scored.join(
        broadcast_if_small(adjacent_versions, n_versions * 128), VERSION
    ).selectExpr(
        KEY,
        LABEL,
        f"{is_flagged(threshold)} AS flagged",
        f"stack(2, {VERSION}, before, TRUE, after, {VERSION}, FALSE) AS (newer, previous_version, is_newer)",
    )
    decisions = aggregate(
        stacked.filter("newer IS NOT NULL AND previous_version IS NOT NULL"),
        ["newer", "previous_version", KEY],
        **{LABEL: f"max({LABEL}) FILTER (WHERE is_newer)"},
        flags="max(flagged) FILTER (WHERE is_newer)",
        flagged_before="max(flagged) FILTER (WHERE NOT is_newer)",
    )
    return aggregate(
        decisions.filter(
            "flags IS NOT NULL AND flagged_before IS NOT NULL"
        ).withColumnRenamed("newer", VERSION),
        [VERSION, "previous_version", LABEL],
        n_compared="count(*)",
        n_both_flagged="count_if(flags AND flagged_before)",
        n_newly_flagged="count_if(flags AND NOT flagged_before)",
        n_newly_cleared="count_if(NOT flags AND flagged_before)",
        n_both_cleared="count_if(NOT flags AND NOT flagged_before)",
    )
