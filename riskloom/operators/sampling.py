"""Exact, reproducible splits and samples, class weights and noise."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from riskloom.functions.draws import draw, random_normal
from riskloom.functions.numbers import finite_or_null, finite_or_zero, nan_to_null
from riskloom.functions.sqltext import literal, literals, quote
from riskloom.operators.columns import require_columns
from riskloom.operators.frames import aggregate, with_columns, from_records
from riskloom.operators.ordered import with_row_number, running_totals
from riskloom.runtime import checkpoint_with_metrics
from riskloom.schema import KEY, LABEL
from riskloom.settings import Settings, SplitSettings

_BUCKET_BITS = 14


def _struct_expr(expressions: Sequence[str]) -> str:
    return f"struct({', '.join(f'{sql} AS part_{index}' for index, sql in enumerate(expressions))})"


def _random_sort_keys(keys: Sequence[str], seed: int, salt: str) -> list[str]:
    """Build sort keys for a seeded random order that keeps rows with the same first key adjacent."""
    if not keys:
        raise ValueError("a repeatable sample needs a column that identifies the rows")
    return [draw(seed, salt, quote(keys[0])), *map(quote, keys)]


def _cutoff_predicate(order: Sequence[str], cutoff: Sequence | None) -> str:
    return (
        f"{_struct_expr(order)} <= {_struct_expr([literal(value) for value in cutoff])}"
        if cutoff
        else "FALSE"
    )


class _StratifiedSelector:
    """Finds the n-th row of each stratum in a random order, without sorting or shuffling the table.

    The first pass counts rows per bucket, using the leading bits of the random sort key. The second
    reads only the bucket containing each stratum's n-th row. Both read only the key and stratum columns.
    """

    def __init__(
        self, df: DataFrame, stratum: str, n_strata: int, order: Sequence[str]
    ):
        bucket = f"shiftright({order[0]}, {64 - _BUCKET_BITS})"
        self._rows = df.selectExpr(
            f"{stratum} AS stratum",
            f"{bucket} AS bucket",
            f"{_struct_expr(order)} AS place",
        )
        size_exprs = {
            f"size_{index}": f"coalesce(sum(if(stratum = {index}, n, 0)), 0)"
            for index in range(n_strata)
        }
        self._histogram, totals = checkpoint_with_metrics(
            aggregate(self._rows, ["stratum", "bucket"], n="count(*)"),
            n_rows="coalesce(sum(n), 0)",
            **size_exprs,
        )
        self.n_rows = totals["n_rows"]
        self.sizes = [totals[name] for name in size_exprs]

    def last_rows(self, quotas: Sequence[int]) -> list[list | None]:
        """Return the sort key of the last row within each stratum's quota, or None for a quota of 0."""
        if not any(quotas):
            return [None] * len(quotas)
        cumulative_counts = running_totals(
            self._histogram,
            ["stratum"],
            ["bucket"],
            {"n": "n"},
            largest_group=2**_BUCKET_BITS,
        )
        offset = f"get(array({literals(quotas)}), stratum) - 1 - (n_running - n)"
        buckets = (
            with_columns(cumulative_counts, position=offset)
            .filter("position BETWEEN 0 AND n - 1")
            .collect()
        )

        def match_predicate(column: str) -> str:
            return " OR ".join(
                f"(stratum = {bucket.stratum} AND {column} = {bucket[column]})"
                for bucket in buckets
            )

        max_bucket_size = max(bucket.n for bucket in buckets)
        numbered = with_row_number(
            self._rows.filter(match_predicate("bucket")),
            ["stratum"],
            ["place"],
            "position",
            max_bucket_size,
        )
        cutoffs = {
            row.stratum: list(row.place)
            for row in numbered.filter(match_predicate("position")).collect()
        }
        return [cutoffs.get(stratum) for stratum in range(len(quotas))]


def allocate_validation_counts(
    class_sizes: Sequence[int], fraction: float
) -> list[int]:
    """Allocate ``ceil(fraction * rows)`` validation rows to classes by largest remainder. Ties go to the higher label."""
    n_rows = sum(class_sizes)
    n_validation = math.ceil(Fraction(str(fraction)) * n_rows)
    quotas, remainders = zip(
        *(divmod(n_validation * size, n_rows or 1) for size in class_sizes)
    )
    labels_by_remainder = sorted(
        range(len(quotas)), key=lambda label: (remainders[label], label), reverse=True
    )
    rounded_up = labels_by_remainder[: n_validation - sum(quotas)]
    return [quota + (label in rounded_up) for label, quota in enumerate(quotas)]


@dataclass(frozen=True)
class StratifiedSplit:
    """A stratified split with exact class quotas, expressed as a row filter that can be saved and reapplied.

    The per-class lists are indexed by label. ``keys`` must uniquely identify a row. Rows with the same first
    key are assigned to the same split, except for at most one group per class that spans the quota cutoff.
    """

    keys: list[str]
    seed: int
    class_sizes: list[int]
    quotas: list[int]
    last_rows: list[list | None]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        settings: SplitSettings = SplitSettings(),
        keys: Sequence[str] = (KEY,),
    ) -> "StratifiedSplit":
        require_columns(df, LABEL, *keys)
        stratum = f"if({LABEL} IN (0, 1), CAST({LABEL} AS INT), NULL)"
        selector = _StratifiedSelector(
            df, stratum, 2, _random_sort_keys(keys, settings.seed, "split")
        )
        if sum(selector.sizes) < selector.n_rows:
            raise ValueError("every row needs a label of 0 or 1")
        quotas = allocate_validation_counts(selector.sizes, settings.validation_share)
        return cls(
            list(keys),
            settings.seed,
            selector.sizes,
            quotas,
            selector.last_rows(quotas),
        )

    @property
    def training_sizes(self) -> list[int]:
        return [size - quota for size, quota in zip(self.class_sizes, self.quotas)]

    @property
    def is_validation(self) -> str:
        """The SQL predicate that selects the validation rows."""
        order = _random_sort_keys(self.keys, self.seed, "split")
        legit_predicate, fraud_predicate = (
            _cutoff_predicate(order, cutoff) for cutoff in self.last_rows
        )
        return f"if({LABEL} = 1, {fraud_predicate}, {legit_predicate})"

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``is_validation`` and the ``class_quota`` of the row's class."""
        legit_quota, fraud_quota = map(literal, self.quotas)
        return with_columns(
            df,
            is_validation=self.is_validation,
            class_quota=f"if({LABEL} = 1, {fraud_quota}, {legit_quota})",
        )


def sample_exactly(
    df: DataFrame, n_rows: int, seed: int = 42, keys: Sequence[str] = (KEY,)
) -> tuple[DataFrame, int]:
    """Return a uniform sample of ``n_rows`` rows (all rows if fewer) and its size. ``keys`` must uniquely identify a row."""
    order = _random_sort_keys(keys, seed, "sample")
    selector = _StratifiedSelector(df, "0", 1, order)
    if selector.n_rows <= n_rows:
        return df, selector.n_rows
    return df.filter(_cutoff_predicate(order, selector.last_rows([n_rows])[0])), n_rows


def split_by_time(
    df: DataFrame, holdout_fraction: float = 0.2, time_column: str = "transactiondt"
) -> tuple[DataFrame, DataFrame]:
    """Split into earlier rows and the last ``ceil(holdout_fraction * rows)``. Missing times sort first; id breaks ties."""
    event_time = nan_to_null(quote(time_column))
    order = [f"{event_time} IS NOT NULL", f"coalesce({event_time}, 0D)", KEY]
    n_rows = df.count()
    n_earlier = n_rows - math.ceil(Fraction(str(holdout_fraction)) * n_rows)
    numbered = with_row_number(
        df.selectExpr(f"{_struct_expr(order)} AS place"),
        [],
        ["place"],
        "position",
        n_rows,
    )
    cutoff_rows = numbered.filter(f"position = {n_earlier - 1}").collect()
    is_earlier = _cutoff_predicate(order, cutoff_rows[0].place if cutoff_rows else None)
    return df.filter(is_earlier), df.filter(f"NOT {is_earlier}")


def get_target_fraud_count(n_legit: int, ratio: float) -> int:
    """Return the target number of fraud rows after oversampling."""
    return math.floor(Fraction(str(ratio)) * n_legit)


def class_weight(fraud_weight: float) -> str:
    return f"if({LABEL} = 1, {literal(float(fraud_weight))}, 1D)"


def class_sizes(df: DataFrame) -> list[int]:
    """Return the legitimate and fraud row counts."""
    require_columns(df, LABEL)
    return list(
        aggregate(
            df, [], legit=f"count_if({LABEL} = 0)", fraud=f"count_if({LABEL} = 1)"
        ).collect()[0]
    )


def class_balance(df: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Report class sizes and weights for the full table, the validation and training splits, and after oversampling."""
    total_sizes = class_sizes(df)
    validation_sizes = allocate_validation_counts(
        total_sizes, settings.split.validation_share
    )
    n_legit, n_fraud = (
        size - quota for size, quota in zip(total_sizes, validation_sizes)
    )
    oversampled_sizes = [
        n_legit,
        max(n_fraud, get_target_fraud_count(n_legit, settings.oversampling.ratio)),
    ]
    stages = {
        "all": total_sizes,
        "validation": validation_sizes,
        "train": [n_legit, n_fraud],
        "oversampled": oversampled_sizes,
    }
    records = (
        {"stage": stage, LABEL: label, "n_rows": size, "stage_rows": sum(sizes)}
        for stage, sizes in stages.items()
        for label, size in enumerate(sizes)
    )
    weight = class_weight(settings.boosting.fraud_weight)
    counts = from_records(
        df.sparkSession,
        records,
        f"stage string, {LABEL} int, n_rows bigint, stage_rows bigint",
    )
    return counts.selectExpr(
        "* EXCEPT (stage_rows)",
        "try_divide(n_rows, stage_rows) AS class_share",
        f"{weight} AS weight",
        f"n_rows * {weight} AS weighted_rows",
    )


def jitter(
    df: DataFrame,
    columns: Sequence[str],
    scale: float = 0.05,
    seed: int = 42,
    keys: Sequence[str] = (KEY,),
) -> DataFrame:
    """Add Gaussian noise whose standard deviation is ``scale`` times that of the column's finite values."""
    stddev_exprs = {
        name: finite_or_zero(f"stddev_samp({finite_or_null(quote(name))})")
        for name in columns
    }
    stddevs = aggregate(df, [], **stddev_exprs).collect()[0]

    def add_noise(name: str) -> str:
        noise = random_normal(seed, f"jitter:{name}", *map(quote, keys))
        return (
            f"{nan_to_null(quote(name))} + {literal(scale * stddevs[name])} * {noise}"
        )

    return with_columns(df, **{name: add_noise(name) for name in columns})
