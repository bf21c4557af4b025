"""Readers and writers for Parquet, CSV and JSON tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sqltext import alias_expressions, names, quote
from riskloom.operators.columns import nans_to_null
from riskloom.runtime import scanning_whole_rows
from riskloom.schema import TABLES, ddl
from riskloom.sources import files
from riskloom.sources.csv_lines import infer_types, token_to_null

# Use RFC 4180 quoting, and preserve whitespace and full timestamp precision.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_TIMESTAMPS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _lower_case_names(df: DataFrame) -> DataFrame:
    lowercase_names = [name.lower() for name in df.columns]
    return df if lowercase_names == df.columns else df.toDF(*lowercase_names)


def _cast_from_string(expr: str, sql_type: str) -> str:
    """Build a SQL cast from a string. Integer casts accept ``1.0``, as written by tools without nullable integers."""
    if sql_type in ("int", "bigint"):
        expr = rf"regexp_replace({expr}, r'\.0*\s*$', '')"
    return f"CAST({expr} AS {sql_type})"


def _has_multiline_records(spark: SparkSession, path: str) -> bool:
    """Return whether any line ends inside a quoted field. The check runs in parallel even on one large file."""
    return (
        not spark.read.text(path)
        .filter("""regexp_count(value, '"') % 2 = 1""")
        .isEmpty()
    )


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    multiline: bool | None = None,
) -> DataFrame:
    """Read CSV files with a header, converting missing-value tokens to null.

    Columns are matched to ``types`` by name. Undeclared types are inferred, which costs an extra scan.
    Files are splittable unless ``multiline`` is true, meaning that values contain line breaks. If it
    is ``None``, multiline records are detected with another scan.
    """
    if multiline is None:
        multiline = _has_multiline_records(spark, path)
    raw_df = _lower_case_names(
        spark.read.options(**_CSV_DIALECT, multiLine=multiline).csv(path)
    )

    def select_cells(columns: list[str]) -> DataFrame:
        return raw_df.selectExpr(
            f"transform(array({names(columns)}), c -> {token_to_null('c')}) AS cells"
        )

    types = dict(types or {})
    if undeclared := [name for name in raw_df.columns if name not in types]:
        types.update(
            infer_types(select_cells(undeclared), undeclared)
            .select("column_name", "inferred_type")
            .collect()
        )
    casts = {
        name: _cast_from_string(f"get(cells, {index})", types[name])
        for index, name in enumerate(raw_df.columns)
    }
    return select_cells(raw_df.columns).selectExpr(*alias_expressions(casts))


def _read_by_suffix(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None,
    multiline: bool | None = None,
) -> DataFrame:
    normalized_path = path.rstrip("/")
    if not normalized_path.endswith((".parquet", ".csv")):
        raise ValueError(
            f"cannot tell the format of {path}: its name must end in .parquet or .csv"
        )
    if not files.exists(spark, path):
        raise FileNotFoundError(f"{path} does not exist")
    if normalized_path.endswith(".csv"):
        return read_csv(spark, path, types, multiline)
    return _lower_case_names(spark.read.parquet(path))


def read_by_extension(
    spark: SparkSession, path: str, types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a ``.parquet`` or ``.csv`` table, lowercasing column names and converting NaN to null."""
    return nans_to_null(_read_by_suffix(spark, path, types))


def read_raw(
    spark: SparkSession, path: str, table_name: str, multiline: bool | None = None
) -> DataFrame:
    """Read a table defined in ``TABLES`` from Parquet or CSV, casting columns to their declared types."""
    types = TABLES[table_name]
    df = _read_by_suffix(spark, path, types, multiline)
    if all(types.get(name, dtype) == dtype for name, dtype in df.dtypes):
        return df
    return df.selectExpr(
        *alias_expressions(
            {c: f"CAST({quote(c)} AS {types.get(c, dtype)})" for c, dtype in df.dtypes}
        )
    )


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    with scanning_whole_rows(df):
        df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV files that round-trip through ``read_csv``, except for missing-value tokens."""
    df.write.mode("overwrite").options(**_CSV_DIALECT, **_CSV_TIMESTAMPS).csv(path)


def write_json(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with JSON Lines files and read them back with the same column types."""
    df.write.mode("overwrite").json(path, ignoreNullFields=False)
    return read_json(df.sparkSession, path, dict(df.dtypes))


def read_json(
    spark: SparkSession, path: str, types: dict[str, str], multiline: bool = False
) -> DataFrame:
    """Read JSON Lines files or, if ``multiline`` is true, files holding one record that may span lines."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"{path} does not exist")
    return spark.read.schema(ddl(types)).json(
        path, multiLine=multiline, mode="FAILFAST"
    )
