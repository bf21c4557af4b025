"""Exact evaluation metrics for scored, labelled rows, for any grouping.

Ranking metrics first count the rows per distinct score. Ties therefore add no overhead, and no score
is rounded or binned.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.functions.matrices import to_matrix
from riskloom.functions.numbers import ratio_or_zero
from riskloom.functions.sqltext import alias_expressions, literal, names, quote
from riskloom.operators.frames import aggregate, with_columns
from riskloom.operators.ordered import running_totals
from riskloom.runtime import max_group_rows, num_shuffle_partitions
from riskloom.schema import LABEL, SCORE

RANKING_METRICS = ("roc_auc", "average_precision")
THRESHOLD_METRICS = ("precision", "recall", "f1")
METRICS = RANKING_METRICS + THRESHOLD_METRICS
OUTCOMES = ("tp", "fp", "fn", "tn")

# Aggregates over ranked scores. A tie between a fraud and a legit row counts as 0.5, and average
# precision is the step-wise sum, not the trapezoidal area that MLlib reports.
RANKING_AGGREGATES = {
    "n_labelled": "coalesce(sum(n_fraud + n_legit), 0)",
    "n_fraud": "coalesce(sum(n_fraud), 0)",
    "roc_auc": "try_divide(sum(n_fraud * (fp_total - fp_running + n_legit / 2)), 1D * max(tp_total) * max(fp_total))",
    "average_precision": "try_divide(sum(n_fraud * (tp_running / (tp_running + fp_running))), max(tp_total))",
}
CLASS_COUNTS = {
    "n_fraud": f"count_if({LABEL} = 1)",
    "n_legit": f"count_if({LABEL} = 0)",
}

# Clip the true class probability to at least 1e-15, so that a fully confident error has a finite loss.
_LOG_LOSS = f"""
    -sum(n_fraud * ln(greatest({SCORE}, 1e-15D)) + n_legit * ln(greatest(1 - {SCORE}, 1e-15D)))
    / sum(n_fraud + n_legit)"""


def is_flagged(threshold: float) -> str:
    return f"({SCORE} >= {literal(float(threshold))})"


def apply_threshold(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add the prediction ``is_fraud`` and its ``threshold``. A score equal to the threshold is flagged."""
    return with_columns(
        scored, is_fraud=is_flagged(threshold), threshold=literal(float(threshold))
    )


def precision_recall_f1(
    tp: str = "tp", fp: str = "fp", fn: str = "fn"
) -> dict[str, str]:
    """Build SQL expressions for precision, recall and F1. Each evaluates to 0 when its denominator is 0."""
    return {
        "precision": ratio_or_zero(tp, f"{tp} + {fp}"),
        "recall": ratio_or_zero(tp, f"{tp} + {fn}"),
        "f1": ratio_or_zero(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
    }


def labelled(scored: DataFrame) -> DataFrame:
    return scored.filter(f"{LABEL} IS NOT NULL")


def rank_scores(
    score_counts_df: DataFrame, by: Sequence[str], largest_group: int | None = None
) -> DataFrame:
    """Add cumulative fraud and legit counts by descending score (``tp_running``, ``fp_running``) and their totals."""
    sort_key_df = with_columns(score_counts_df, _descending=f"-{SCORE}")
    return running_totals(
        sort_key_df,
        by,
        ["_descending"],
        {"tp": "n_fraud", "fp": "n_legit"},
        largest_group=largest_group,
    )


def _rank_score_counts(
    scored: DataFrame, by: Sequence[str], largest_group: int | None = None
) -> DataFrame:
    return rank_scores(
        aggregate(labelled(scored), [*by, SCORE], **CLASS_COUNTS), by, largest_group
    )


def measure(
    scored: DataFrame,
    by: Sequence[str] = (),
    threshold: float = 0.5,
    largest_group: int | None = None,
) -> DataFrame:
    """Compute ``n_labelled``, ``n_fraud``, the five ``METRICS``, the four ``OUTCOMES`` and ``log_loss`` per group.

    ``roc_auc`` is null if either class is absent. ``average_precision`` is null if there are no fraud rows.
    """
    flagged = is_flagged(threshold)
    outcome_terms = {
        "tp": ("n_fraud", "0"),
        "fp": ("n_legit", "0"),
        "fn": ("0", "n_fraud"),
        "tn": ("0", "n_legit"),
    }
    outcome_exprs = {
        name: f"coalesce(sum(if({flagged}, {above}, {below})), 0)"
        for name, (above, below) in outcome_terms.items()
    }
    totals_df = aggregate(
        _rank_score_counts(scored, by, largest_group),
        by,
        **RANKING_AGGREGATES,
        **outcome_exprs,
        log_loss=_LOG_LOSS,
    )
    return with_columns(
        totals_df, threshold=literal(float(threshold)), **precision_recall_f1()
    )


def _pack_scores_by_stage(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Serialize each class's scores into one binary value per batch and stage."""
    for batch in batches:
        labels, stage_scores = batch[LABEL].to_numpy(), to_matrix(batch["staged"]).T
        legit, fraud = (
            [scores.tobytes() for scores in stage_scores[:, labels == label]]
            for label in (0, 1)
        )
        yield pa.record_batch(
            {
                "stage": np.arange(len(stage_scores), dtype=np.int32),
                "legit": legit,
                "fraud": fraud,
            }
        )


def _compute_stage_metrics(parts: pa.Table) -> pa.Table:
    scores_by_class = [
        np.sort(np.frombuffer(b"".join(parts[name].to_pylist())))
        for name in ("fraud", "legit")
    ]
    scores = np.unique(np.concatenate(scores_by_class))[::-1]
    tp, fp = (
        len(class_scores) - class_scores.searchsorted(scores)
        for class_scores in scores_by_class
    )
    n_fraud = np.diff(tp, prepend=0)
    n_legit = np.diff(fp, prepend=0)
    losses = -(
        n_fraud * np.log(scores.clip(1e-15))
        + n_legit * np.log((1 - scores).clip(1e-15))
    )

    def mean(terms: np.ndarray, n_rows: int) -> pa.Array:
        """Average over ``n_rows``, summing the terms in rank order to match ``measure``."""
        return pa.array([terms.cumsum()[-1] / n_rows if n_rows else None], pa.float64())

    average_precision = mean(n_fraud * (tp / (tp + fp)), n_fraud.sum())
    log_loss = mean(losses, n_fraud.sum() + n_legit.sum())
    return pa.table(
        {
            "stage": parts["stage"][:1],
            "average_precision": average_precision,
            "log_loss": log_loss,
        }
    )


def compute_metrics_by_stage(scored: DataFrame, n_rows: int) -> DataFrame:
    """Compute average precision and log loss, as in ``measure``, for each ``stage`` of the ``staged`` score array.

    If one task can sort a stage's ``n_rows`` scores, they are shuffled as binary blocks instead of one row per score.
    """
    spark = scored.sparkSession
    if n_rows > max_group_rows(spark):
        exploded_df = scored.selectExpr(
            LABEL, f"posexplode_outer(staged) AS (stage, {SCORE})"
        )
        return measure(exploded_df, ["stage"], largest_group=n_rows).select(
            "stage", "average_precision", "log_loss"
        )
    packed_df = labelled(scored).mapInArrow(
        _pack_scores_by_stage, "stage int, legit binary, fraud binary"
    )
    stage_groups = packed_df.repartition(
        num_shuffle_partitions(spark), "stage"
    ).groupBy("stage")
    return stage_groups.applyInArrow(
        _compute_stage_metrics, "stage int, average_precision double, log_loss double"
    )


def compute_curves(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ROC and precision-recall curves, with one point per distinct score."""
    return _rank_score_counts(scored, by).selectExpr(
        *map(quote, by),
        f"{SCORE} AS score",
        "tp_running AS tp",
        "fp_running AS fp",
        "tp_running / (tp_running + fp_running) AS precision",
        "try_divide(tp_running, tp_total) AS recall",
        "try_divide(fp_running, fp_total) AS false_positive_rate",
    )


def count_outcomes(
    scored: DataFrame, by: Sequence[str] = (), threshold: float = 0.5
) -> DataFrame:
    """Count true and false positives and negatives (``OUTCOMES``) per group."""
    flagged = is_flagged(threshold)
    return aggregate(
        scored,
        by,
        tp=f"count_if({flagged} AND {LABEL} = 1)",
        fp=f"count_if({flagged} AND {LABEL} = 0)",
        fn=f"count_if(NOT {flagged} AND {LABEL} = 1)",
        tn=f"count_if(NOT {flagged} AND {LABEL} = 0)",
    )


def confusion_matrix(outcomes_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot outcome counts into four rows by actual and predicted class."""
    unpivot_expr = "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual, predicted, n_rows)"
    return outcomes_df.selectExpr(*map(quote, by), unpivot_expr)


def classification_report(outcomes_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus accuracy and the macro and weighted averages."""
    legit_metrics = precision_recall_f1("tn", "fn", "fp").values()
    fraud_metrics = precision_recall_f1().values()
    n_legit = "(tn + fp)"
    n_fraud = "(tp + fn)"
    n_rows = "(tp + fp + fn + tn)"
    entries = {
        "legit": [*legit_metrics, n_legit],
        "fraud": [*fraud_metrics, n_fraud],
        "accuracy": [*[ratio_or_zero("tp + tn", n_rows)] * 3, n_rows],
        "macro avg": [
            *(f"({a} + {b}) / 2" for a, b in zip(legit_metrics, fraud_metrics)),
            n_rows,
        ],
        "weighted avg": [
            *(
                ratio_or_zero(f"{a} * {n_legit} + {b} * {n_fraud}", n_rows)
                for a, b in zip(legit_metrics, fraud_metrics)
            ),
            n_rows,
        ],
    }
    stack_args = ", ".join(
        f"{literal(entry)}, {', '.join(row)}" for entry, row in entries.items()
    )
    return outcomes_df.selectExpr(
        *map(quote, by),
        f"stack({len(entries)}, {stack_args}) AS (entry, precision, recall, f1, support)",
    )


def sweep_thresholds(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute outcome counts, precision, recall and F1 at each threshold from 0 to 100 percent."""
    # Multiplying by 100 can round across a threshold, so compare the score with the nearest threshold itself.
    nearest_pct = f"CAST(rint({SCORE} * 100) AS INT)"
    binned_df = with_columns(
        scored,
        threshold_pct=f"{nearest_pct} - if({SCORE} < {nearest_pct} / 100D, 1, 0)",
    )
    bin_counts_df = aggregate(binned_df, [*by, "threshold_pct"], **CLASS_COUNTS)
    histograms_df = aggregate(
        bin_counts_df, by, steps="collect_list(struct(threshold_pct, n_fraud, n_legit))"
    )

    def build_sum_expr(count_field: str, comparison: str) -> str:
        return f"aggregate(steps, 0L, (sum, s) -> sum + if(s.threshold_pct {comparison} threshold_pct, s.{count_field}, 0))"

    outcome_exprs = {
        "tp": build_sum_expr("n_fraud", ">="),
        "fp": build_sum_expr("n_legit", ">="),
        "fn": build_sum_expr("n_fraud", "<"),
        "tn": build_sum_expr("n_legit", "<"),
    }
    sweep_df = histograms_df.selectExpr(
        "*", "explode(sequence(0, 100)) AS threshold_pct"
    )
    return with_columns(
        sweep_df.selectExpr(
            *map(quote, by), "threshold_pct", *alias_expressions(outcome_exprs)
        ),
        **precision_recall_f1(),
    )


def find_best_thresholds(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Find the score threshold that maximizes F1 for each group with fraud rows. Ties go to the highest threshold."""
    points_df = (
        _rank_score_counts(scored, by)
        .filter("tp_total > 0")
        .selectExpr(
            *map(quote, by),
            f"{SCORE} AS threshold",
            "tp_running AS tp",
            "fp_running AS fp",
            "tp_total - tp_running AS fn",
        )
    )
    point_expr = f"struct({names(['threshold', 'tp', 'fp', 'fn', *THRESHOLD_METRICS])})"
    best_df = aggregate(
        with_columns(points_df, **precision_recall_f1()),
        by,
        best=f"max_by({point_expr}, struct(f1, threshold))",
    )
    return best_df.select(*map(quote, by), "best.*")
