"""Association metrics between input columns and the label or model score."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import is_finite, ratio_or_zero
from riskloom.functions.sqltext import array, literal, names, quote
from riskloom.operators.counts import column_name_at_position
from riskloom.operators.frames import aggregate, with_columns
from riskloom.operators.ordered import running_totals
from riskloom.operators.skew import find_hot_keys, salted_join
from riskloom.runtime import WIDE_ROW_COST, checkpoint_with_metrics
from riskloom.schema import LABEL, SCORE

ASSOCIATION_METRICS = ("n_pairs", "pearson", "spearman", "cramers_v")


def _compute_correlations(
    value_stats: DataFrame, keys: Sequence[str], largest_group: int | None
) -> DataFrame:
    """Correlate each column with an outcome, using statistics pre-aggregated by distinct value.

    Each row of ``value_stats`` holds the row count ``n``, the outcome's ``y_sum``, ``y_squares``, ``y_min``
    and ``y_max``, and the ``rank_sum`` and ``rank_squares`` of the outcome ranks.
    """
    sum_exprs = {"n": "n", "x": "number * n", "y": "y_sum", "rank": "rank_sum"}
    centred_df = with_columns(
        running_totals(
            value_stats,
            keys,
            ["number", "text"],
            sum_exprs,
            largest_group=largest_group,
        ),
        dx="number - x_total / n_total",
        dx_rank="n_running - (n + n_total) / 2",
        dy="y_sum - n * (y_total / n_total)",
        dy_rank="rank_sum - n * (rank_total / n_total)",
    )
    y_sum_of_squares = "(sum(y_squares) - pow(sum(y_sum), 2) / sum(n))"
    rank_sum_of_squares = "(sum(rank_squares) - pow(sum(rank_sum), 2) / sum(n))"
    has_variance = "min(y_min) < max(y_max)"
    pearson = (
        f"try_divide(sum(dx * dy), sqrt(sum(n * dx * dx)) * sqrt({y_sum_of_squares}))"
    )
    spearman = f"try_divide(sum(dx_rank * dy_rank), sqrt(sum(n * dx_rank * dx_rank)) * sqrt({rank_sum_of_squares}))"
    # For a binary label, chi-square / n equals the fraction of label variance explained by the categories.
    cramers_v = f"sqrt(try_divide(sum(dy * dy / n), {y_sum_of_squares}))"
    return aggregate(
        centred_df,
        keys,
        n_pairs="sum(n)",
        pearson=f"if(count(number) > 1 AND {has_variance}, {pearson}, NULL)",
        spearman=f"if(count(number) > 1 AND {has_variance}, {spearman}, NULL)",
        cramers_v=f"if(count(text) > 1 AND {has_variance}, {cramers_v}, NULL)",
    )


def label_correlations(
    label_counts: DataFrame, largest_group: int | None = None
) -> DataFrame:
    """Correlate columns with the label: Pearson and Spearman for numeric columns, Cramer's V for strings.

    ``label_counts`` holds ``n_legit`` and ``n_fraud`` for each valid value.
    """
    # The ranks of a binary label are a linear function of it, so the label can be used as its own rank.
    value_stats = with_columns(
        label_counts,
        n="n_legit + n_fraud",
        y_min="if(n_legit > 0, 0, 1)",
        y_max="if(n_fraud > 0, 1, 0)",
        **dict.fromkeys(["y_sum", "y_squares", "rank_sum", "rank_squares"], "n_fraud"),
    )
    return _compute_correlations(value_stats, ["column_name"], largest_group)


def score_correlations(scored_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson and Spearman correlations of numeric ``columns`` with the score, using pairwise-complete rows."""
    scored_df = scored_df.filter(is_finite(SCORE))
    values_df = scored_df.selectExpr(
        SCORE, f"CAST(array({names(columns)}) AS ARRAY<DOUBLE>) AS numbers"
    )

    # Sort the distinct scores once for all columns. Each column counts only the rows where it has a finite value.
    count_exprs = {
        f"n{index}": f"count_if({is_finite(quote(name))})"
        for index, name in enumerate(columns)
    }
    score_counts, totals = checkpoint_with_metrics(
        aggregate(scored_df, [SCORE], count="count(*)", **count_exprs),
        n_rows="coalesce(sum(count), 0)",
        n_scores="count(*)",
        **{n: f"coalesce(sum({n}), 0)" for n in count_exprs},
        **{
            f"mean_{n}": ratio_or_zero(f"sum(double({SCORE}) * {n})", f"sum({n})")
            for n in count_exprs
        },
    )
    sum_exprs = {name: name for name in ["count", *count_exprs]}
    cumulative_df = running_totals(
        score_counts,
        [],
        [SCORE],
        sum_exprs,
        largest_group=totals["n_scores"] * WIDE_ROW_COST,
    )
    ranks = array(
        f"{n}_running - ({n} + {literal(totals[n])}) / 2" for n in count_exprs
    )
    ranked_df = salted_join(
        values_df,
        cumulative_df.selectExpr(SCORE, f"CAST({ranks} AS ARRAY<DOUBLE>) AS ranks"),
        SCORE,
        ["numbers"],
        hot=find_hot_keys(score_counts, SCORE, totals["n_rows"]),
    )
    pairs_df = ranked_df.selectExpr(
        SCORE, "ranks", "posexplode(numbers) AS (position, number)"
    ).filter(is_finite("number"))
    means = array(literal(totals[f"mean_{n}"]) for n in count_exprs)
    value_stats = aggregate(
        with_columns(
            pairs_df, y=f"{SCORE} - get({means}, position)", rank="get(ranks, position)"
        ),
        ["position", "number"],
        n="count(*)",
        y_sum="sum(y)",
        y_squares="sum(y * y)",
        y_min=f"min({SCORE})",
        y_max=f"max({SCORE})",
        rank_sum="sum(rank)",
        rank_squares="sum(rank * rank)",
    )
    named_stats = with_columns(
        value_stats,
        column_name=column_name_at_position(columns),
        text="CAST(NULL AS STRING)",
    )
    return _compute_correlations(named_stats, ["column_name"], totals["n_rows"])


def fraud_rate_by_bin(
    label_counts: DataFrame, group_by: Sequence[str] = (), n_bins: int = 10
) -> DataFrame:
    """Compute label counts and fraud rate per category or equal-width bin. All groups share the same bin edges."""
    # Safe to broadcast: one row per column, regardless of data size.
    bounds_df = aggregate(
        label_counts, ["column_name"], low="min(number)", high="max(number)"
    )
    bin_index = f"least({n_bins - 1}, floor(coalesce(try_divide({n_bins} * (number - low), high - low), 0)))"
    binned_df = with_columns(
        label_counts.join(F.broadcast(bounds_df), "column_name"),
        bin=f"coalesce(text, CAST({bin_index} AS STRING))",
    )
    counts = aggregate(
        binned_df,
        [*group_by, "column_name", "bin"],
        n_legit="sum(n_legit)",
        n_fraud="sum(n_fraud)",
    )
    return with_columns(counts, fraud_rate="n_fraud / (n_legit + n_fraud)")


def fraud_rate_by_segment(
    df: DataFrame, segment_cols: Sequence[str], weight: str = "1L"
) -> DataFrame:
    """Compute row count, fraud rate and mean amount per segment, weighting each row by ``weight``."""
    totals = aggregate(
        df,
        segment_cols,
        n_rows=f"sum({weight})",
        n_fraud=f"sum({weight} * {LABEL})",
        amount=f"sum({weight} * transactionamt)",
    )
    return totals.selectExpr(
        *map(quote, segment_cols),
        "n_rows",
        "n_fraud",
        "n_fraud / n_rows AS fraud_rate",
        "amount / n_rows AS mean_amount",
    )
