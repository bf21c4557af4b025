"""Production precision and recall, computed from the prediction log and labels that arrive weeks later.

A stream-stream join cannot retract a label that is later corrected. Both streams are therefore merged
into per-request state, and each state update emits deltas to the totals. The cost of a micro-batch
is proportional to its size, regardless of the length of the history.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from riskloom.functions.calendar import microseconds
from riskloom.functions.sqltext import literal
from riskloom.operators.frames import aggregate, with_columns
from riskloom.operators.metrics import is_flagged, precision_recall_f1
from riskloom.schema import LABEL, REQUEST_KEY, VERSION, ddl
from riskloom.sources import files
from riskloom.streaming.runner import StreamJob, StreamOptions, upsert_aggregates

# Per-request state. The _UNKNOWN sentinel is below every real value, so states merge by column-wise maximum.
# A label report is encoded as 2 * timestamp + label, so the maximum is the latest, with ties resolved as fraud.
_REQUEST_STATE_COLUMNS = [REQUEST_KEY, "version", "flagged", "logged_label", "report"]
_UNKNOWN = -(2**62)
_DELTA_COLUMNS = ["version", "flagged", "label", "n"]

# Consecutive ids share one state entry to amortize the per-group call overhead.
_BLOCK_BITS = 8


def _merge_by_request(states: np.ndarray) -> np.ndarray:
    """Merge state rows into one per request by taking the column-wise maximum."""
    states = states[np.argsort(states[:, 0])]
    return np.maximum.reduceat(states, np.unique(states[:, 0], return_index=True)[1])


def _extract_outcomes(states: np.ndarray) -> np.ndarray:
    """Return (version, flagged, label) for each request with a logged prediction."""
    _, version, flagged, logged_label, report = states[states[:, 1] != _UNKNOWN].T
    return np.column_stack(
        [version, flagged, np.where(report == _UNKNOWN, logged_label, report % 2)]
    )


def _merge_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pre-aggregate each batch by request before the shuffle, so a hot key cannot overload one task."""
    for batch in batches:
        yield pd.DataFrame(
            _merge_by_request(batch.to_numpy(np.int64)), columns=_REQUEST_STATE_COLUMNS
        )


def _update_block_state(
    _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    old_states = new_states = np.frombuffer(
        state.get[0] if state.exists else b"", "<i8"
    ).reshape(-1, len(_REQUEST_STATE_COLUMNS))
    for batch in batches:
        new_states = _merge_by_request(
            np.vstack([new_states, batch[_REQUEST_STATE_COLUMNS].to_numpy(np.int64)])
        )
    state.update((new_states.astype("<i8").tobytes(),))

    retracted = _extract_outcomes(old_states)
    added = _extract_outcomes(new_states)
    outcomes, outcome_indices = np.unique(
        np.vstack([retracted, added]), axis=0, return_inverse=True
    )
    deltas = np.bincount(
        outcome_indices[len(retracted) :], minlength=len(outcomes)
    ) - np.bincount(outcome_indices[: len(retracted)], minlength=len(outcomes))
    yield pd.DataFrame(
        np.column_stack([outcomes, deltas])[deltas != 0], columns=_DELTA_COLUMNS
    )


def track_live_metrics(
    log_df: DataFrame,
    labels_df: DataFrame,
    path: str,
    options: StreamOptions,
    threshold: float = 0.5,
    id_spacing: int = 1,
) -> StreamJob:
    """Maintain the confusion matrix, precision, recall and F1 per model version as either stream advances.

    ``id_spacing`` is the typical gap between consecutive request ids. It does not affect results, but lets
    sparse ids share state entries too. The spacing is fixed when the checkpoint is first created.
    """
    if id_spacing < 1:
        raise ValueError("id_spacing must be positive")
    layout = files.get_or_create_record(
        log_df.sparkSession,
        f"{options.checkpoint}/layout.json",
        lambda: {"block_bits": min(_BLOCK_BITS + id_spacing.bit_length() - 1, 63)},
    )
    unknown = literal(_UNKNOWN)
    log_updates_df = log_df.selectExpr(
        REQUEST_KEY,
        f"CAST({VERSION} AS BIGINT)",
        f"if({is_flagged(threshold)}, 1L, 0L)",
        f"coalesce({LABEL}, {unknown})",
        unknown,
    )
    label_updates_df = labels_df.where(f"{LABEL} IS NOT NULL").selectExpr(
        REQUEST_KEY,
        unknown,
        unknown,
        unknown,
        f"2 * {microseconds('reported_at')} + {LABEL}",
    )
    updates_df = (
        log_updates_df.toDF(*_REQUEST_STATE_COLUMNS)
        .union(label_updates_df)
        .mapInPandas(
            _merge_batches, ddl(dict.fromkeys(_REQUEST_STATE_COLUMNS, "bigint"))
        )
    )
    grouped_by_block = with_columns(
        updates_df, block=f"shiftright({REQUEST_KEY}, {layout['block_bits']})"
    ).groupBy("block")
    deltas_df = grouped_by_block.applyInPandasWithState(
        _update_block_state,
        ddl(dict.fromkeys(_DELTA_COLUMNS, "bigint")),
        "facts binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    outcomes = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}
    totals_df = aggregate(
        with_columns(deltas_df, **{VERSION: "CAST(version AS STRING)"}),
        [VERSION],
        n_requests="sum(n)",
        n_labelled="sum(if(label >= 0, n, 0))",
        **{
            name: f"sum(if(flagged = {flagged} AND label = {label}, n, 0))"
            for name, (flagged, label) in outcomes.items()
        },
    )
    return upsert_aggregates(
        with_columns(totals_df, **precision_recall_f1()),
        [VERSION],
        VERSION,
        path,
        options,
    )
