"""Joins between transactions and their identity (device) records."""

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sqltext import names, quote
from riskloom.operators.columns import text_columns
from riskloom.operators.counts import value_counts
from riskloom.operators.frames import aggregate, with_columns
from riskloom.operators.ordered import with_row_number
from riskloom.runtime import (
    WIDE_ROW_COST,
    broadcast_if_small,
    hint_shuffle_join,
    checkpoint_with_count,
    max_broadcast_bytes,
    max_group_rows,
    num_shuffle_partitions,
    checkpoint_df,
    union_all,
)
from riskloom.schema import COPY, KEY

JOIN_WEIGHT = "coalesce(_n_matches, 1L)"

_BYTES_PER_KEY = 64
_HASHED_BYTES_PER_TASK = 32 * 2**20


def _get_identity_stats(identity: DataFrame) -> tuple[int, int]:
    """Return the maximum row count per join key and the table's estimated in-memory size in bytes."""
    concat_expr = f"concat_ws('', {names([KEY, *text_columns(identity)])})"
    row_bytes = (
        f"{_BYTES_PER_KEY + 8 * len(identity.columns)} + octet_length({concat_expr})"
    )
    key_stats_df = aggregate(identity, [KEY], n="count(*)", n_bytes=f"sum({row_bytes})")
    return aggregate(
        key_stats_df,
        [],
        most="coalesce(max(n), 1)",
        n_bytes="coalesce(sum(n_bytes), 0)",
    ).collect()[0]


def _number_duplicates(identity: DataFrame, max_matches: int) -> DataFrame:
    """Number the rows of each key by content hash, so that the result does not depend on input order."""
    hashed_df = with_columns(
        identity, _content=f"xxhash64(to_json(struct({names(identity.columns)})))"
    )
    if max_matches <= max_group_rows(identity.sparkSession):
        return with_row_number(hashed_df, [KEY], ["_content"], COPY, max_matches).drop(
            "_content"
        )
    # Identical rows are interchangeable. A checkpointed ID breaks ties so range partitioning can split them.
    hashed_df = checkpoint_df(
        with_columns(hashed_df, _serial="monotonically_increasing_id()")
    )
    return with_row_number(
        hashed_df, [KEY], ["_content", "_serial"], COPY, max_matches
    ).drop("_content", "_serial")


def _salted_join(
    transactions: DataFrame, numbered_identity: DataFrame, rows_per_salt: int
) -> DataFrame:
    """Left-join on a salted key, replicating each transaction once per salt bucket of its identity rows."""
    salted_identity = checkpoint_df(
        with_columns(numbered_identity, _salt=f"{COPY} DIV {rows_per_salt}")
    )
    hot_keys_df, n_keys = checkpoint_with_count(
        aggregate(salted_identity.filter("_salt > 0"), [KEY], _last="max(_salt)")
    )
    salted_df = transactions.join(
        broadcast_if_small(hot_keys_df, n_keys * _BYTES_PER_KEY), KEY, "left"
    )
    salted_df = salted_df.selectExpr(
        "* EXCEPT (_last)", "explode(sequence(0L, coalesce(_last, 0L))) AS _salt"
    )
    salted_df = salted_df.repartition(
        num_shuffle_partitions(transactions.sparkSession), KEY, "_salt"
    )
    return salted_df.join(
        hint_shuffle_join(salted_identity), [KEY, "_salt"], "left"
    ).drop("_salt")


def _hash_join(transactions: DataFrame, identity: DataFrame, n_bytes: int) -> DataFrame:
    """Left-join with a hash join to avoid sorting wide transaction rows, bounding the build side per task."""
    spark = identity.sparkSession
    if n_bytes <= max_broadcast_bytes(spark):
        return transactions.join(F.broadcast(identity), KEY, "left")
    n_partitions = max(
        num_shuffle_partitions(spark), math.ceil(n_bytes / _HASHED_BYTES_PER_TASK)
    )
    build_df = identity.repartition(n_partitions, KEY).hint("shuffle_hash")
    return transactions.repartition(n_partitions, KEY).join(build_df, KEY, "left")


def join_identity(
    transactions: DataFrame, identity: DataFrame, number_copies: bool = False
) -> DataFrame:
    """Left-join identity rows to transactions. A transaction with several identity rows appears once for each.

    Non-key columns present in both tables get the suffixes ``_x`` and ``_y``. ``number_copies`` adds
    ``identity_copy``, which is unique within a transaction. Spark cannot split a skewed key on the
    right side of a left join, so keys that exceed the per-task row limit are salted.
    """
    shared_columns = sorted(set(transactions.columns) & set(identity.columns) - {KEY})
    if shared_columns:
        transactions = transactions.withColumnsRenamed(
            {name: f"{name}_x" for name in shared_columns}
        )
        identity = identity.withColumnsRenamed(
            {name: f"{name}_y" for name in shared_columns}
        )

    max_rows_per_task = math.ceil(max_group_rows(identity.sparkSession) / WIDE_ROW_COST)
    max_matches, n_bytes = _get_identity_stats(identity)
    if max_matches > max_rows_per_task:
        joined_df = _salted_join(
            transactions, _number_duplicates(identity, max_matches), max_rows_per_task
        )
    else:
        identity = (
            _number_duplicates(identity, max_matches) if number_copies else identity
        )
        joined_df = _hash_join(transactions, identity, n_bytes)
    return joined_df.fillna({COPY: 0}) if number_copies else joined_df.drop(COPY)


def with_join_weight(transactions: DataFrame, identity: DataFrame) -> DataFrame:
    """Add the match count used by ``JOIN_WEIGHT``, the number of rows each transaction produces in the join.

    Statistics on the joined transaction columns need only this weight. Duplicate keys are rare, so they
    are usually broadcast and the wide table is not shuffled at all.
    """
    match_counts_df = aggregate(
        identity.selectExpr(f"{KEY} AS _repeated"), ["_repeated"], _n_matches="count(*)"
    )
    duplicate_keys_df, n_keys = checkpoint_with_count(
        match_counts_df.filter("_n_matches > 1")
    )
    weights_df = broadcast_if_small(duplicate_keys_df, n_keys * _BYTES_PER_KEY)
    return transactions.join(weights_df, F.expr(f"{KEY} = _repeated"), "left")


def join_identity_keys(transactions: DataFrame, identity: DataFrame) -> DataFrame:
    """Return the numbered rows of ``join_identity`` without identity columns, reading only the identity join key."""
    copy_index_expr = f"explode(sequence(0L, {JOIN_WEIGHT} - 1)) AS {COPY}"
    return with_join_weight(transactions, identity).selectExpr(
        *map(quote, transactions.columns), copy_index_expr
    )


def joined_value_counts(
    transactions: DataFrame,
    identity: DataFrame,
    columns: Iterable[str],
    usable_only: bool = False,
) -> DataFrame:
    """Compute the value counts of the joined table without materializing the wide join."""
    columns = list(columns)
    identity_columns = [name for name in columns if name in identity.columns]
    transaction_columns = [name for name in columns if name not in identity_columns]
    count_dfs = []
    if transaction_columns:
        weighted_df = with_join_weight(transactions, identity)
        count_dfs.append(
            value_counts(
                weighted_df,
                transaction_columns,
                weight=JOIN_WEIGHT,
                usable_only=usable_only,
            )
        )
    if identity_columns:
        # Adaptive query execution can split a skewed key on the left side of a semi join.
        keys_df = hint_shuffle_join(transactions.select(KEY))
        joined_df = identity.selectExpr(
            KEY, *map(quote, identity_columns), "1L AS n_joined"
        ).join(keys_df, KEY, "left_semi")
        if not usable_only:
            # A single weighted row of nulls represents all transactions without an identity row.
            unmatched_df = keys_df.join(
                identity.select(KEY).distinct(), KEY, "left_anti"
            )
            unmatched_count_df = aggregate(
                unmatched_df, [], n_joined="count(*)"
            ).filter("n_joined > 0")
            joined_df = joined_df.unionByName(
                unmatched_count_df, allowMissingColumns=True
            )
        count_dfs.append(
            value_counts(
                joined_df, identity_columns, weight="n_joined", usable_only=usable_only
            )
        )
    return union_all(count_dfs)


def audit_join(transactions: DataFrame, identity: DataFrame) -> DataFrame:
    """Return a one-row summary of join coverage, orphan identity rows and fan-out from duplicate keys."""
    keys_df = transactions.selectExpr(KEY, "1L AS payments", "0L AS devices").union(
        identity.selectExpr(KEY, "0L", "1L")
    )
    count_exprs = {
        "n_transactions": "payments",
        "n_identity_rows": "devices",
        "n_matched": "if(devices > 0, payments, 0)",
        "n_multiple": "if(devices > 1, payments, 0)",
        "n_orphan_rows": "if(payments = 0, devices, 0)",
        "n_joined_rows": "payments * greatest(devices, 1)",
    }
    key_counts_df = aggregate(
        keys_df, [KEY], payments="sum(payments)", devices="sum(devices)"
    )
    totals_df = aggregate(
        key_counts_df,
        [],
        **{name: f"coalesce(sum({sql}), 0)" for name, sql in count_exprs.items()},
    )
    return with_columns(totals_df, coverage="try_divide(n_matched, n_transactions)")
