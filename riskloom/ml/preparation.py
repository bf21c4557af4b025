"""Fitted preprocessing that transforms raw columns into model features, shared by training and scoring."""

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sqltext import alias_expressions, array, literals, names, quote
from riskloom.operators.columns import NON_FEATURE_COLUMNS, input_types
from riskloom.operators.counts import value_counts
from riskloom.operators.encode import (
    FrequencyEncoder,
    LabelEncoder,
    build_frequency_table,
    build_label_dictionary,
)
from riskloom.operators.features import (
    FEATURE_CATALOGUE,
    FREQUENCY_COLUMNS,
    add_features,
    get_available_features,
    get_features_by_name,
)
from riskloom.operators.frames import with_columns
from riskloom.operators.identity import join_identity, joined_value_counts
from riskloom.operators.impute import (
    FillValues,
    fill_missing,
    impute_value_counts,
    fill_missing_expr,
    fit_fill_values,
)
from riskloom.operators.packed import (
    PACKED_COLUMN,
    pack_numeric_columns,
    get_packed_columns,
    select_packed,
)
from riskloom.operators.requests import flatten
from riskloom.runtime import (
    run_concurrently,
    checkpoint_with_count,
    scanning_whole_rows,
    checkpoint_df,
)
from riskloom.schema import FEATURES, FIELDS, NUMBERS
from riskloom.settings import CleaningSettings, FeatureSettings
from riskloom.sources import files
from riskloom.sources.tables import write_parquet

_DICTIONARY_SCHEMA = "column_name string, category string, code int, n_rows bigint"
_FREQUENCY_SCHEMA = "column_name string, field_value double, n_rows bigint"

# Spark skips whole-stage code generation for operators with more columns than this.
_MAX_CODEGEN_WIDTH = 100


def _to_double_array(columns: Iterable[str]) -> str:
    return f"CAST(array({names(columns)}) AS ARRAY<DOUBLE>)"


def _with_codegen_barrier(array_expr: str) -> str:
    """Append a no-op ``transform`` of an empty array to exclude the projection from whole-stage code generation.

    If fused with joins, the projection would end up in a single method too large for the JVM to compile.
    ``array_expr`` stays outside the ``transform`` call, whose arguments Spark evaluates in interpreted mode.
    """
    return f"concat({array_expr}, transform({_to_double_array([])}, x -> x))"


def pack_inputs(
    df: DataFrame, cleaning: CleaningSettings, apart: Iterable[str] = ()
) -> DataFrame:
    """Checkpoint the key, label and input columns of ``df`` in one pass, packing the numeric inputs.

    Columns that an engineered feature depends on, and those in ``apart``, are left unpacked.
    """
    types = input_types(df.drop(*cleaning.drop_columns))
    unpacked_cols = {
        *apart,
        *(name for feature in FEATURE_CATALOGUE for name in feature.inputs),
    }
    numeric_cols = [
        name
        for name, dtype in types.items()
        if dtype == "double" and name not in unpacked_cols
    ]
    unused_cols = (
        name
        for name in df.columns
        if name not in types and name not in NON_FEATURE_COLUMNS
    )
    with scanning_whole_rows(df):
        return checkpoint_df(pack_numeric_columns(df.drop(*unused_cols), numeric_cols))


@dataclass(frozen=True)
class Preparation:
    """Fill values, label encodings and frequency encodings, all fitted in one pass over the training data.

    A row's features never depend on other rows, so the transform also works on streaming DataFrames,
    and the same input values produce exactly the same features in serving as in training.
    """

    input_types: dict[str, str]
    fill_values: FillValues
    codes: LabelEncoder
    frequencies: FrequencyEncoder
    engineered: list[str]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        cleaning: CleaningSettings = CleaningSettings(),
        feature_settings: FeatureSettings | None = FeatureSettings(),
    ) -> "Preparation":
        """Fit on the input columns of ``df``. Feature engineering is skipped if ``feature_settings`` is None."""
        types = input_types(df.drop(*cleaning.drop_columns))
        return cls._from_counts(
            value_counts(df, types), types, cleaning, feature_settings
        )

    @classmethod
    def fit_joined(
        cls,
        transactions: DataFrame,
        identity: DataFrame,
        cleaning: CleaningSettings = CleaningSettings(),
        feature_settings: FeatureSettings | None = FeatureSettings(),
    ) -> "Preparation":
        """Equivalent to ``fit`` on the joined tables, but avoids shuffling the transactions for the join."""
        types = input_types(transactions.drop(*cleaning.drop_columns)) | input_types(
            identity.drop(*cleaning.drop_columns)
        )
        return cls._from_counts(
            joined_value_counts(transactions, identity, types),
            types,
            cleaning,
            feature_settings,
        )

    @classmethod
    def _from_counts(
        cls,
        counts: DataFrame,
        types: dict[str, str],
        cleaning: CleaningSettings,
        feature_settings: FeatureSettings | None,
    ) -> "Preparation":
        counts, n_counts = checkpoint_with_count(counts)

        def fit_fill_values_for_type(dtype: str) -> FillValues:
            return fit_fill_values(
                counts,
                {name: dtype for name in types if types[name] == dtype},
                cleaning,
                n_counts,
            )

        def fit_numeric() -> tuple[FillValues, FrequencyEncoder]:
            fills = fit_fill_values_for_type("double")
            frequency_fills = {
                name: fills[name] for name in FREQUENCY_COLUMNS if name in fills
            }
            return fills, FrequencyEncoder(
                checkpoint_df(
                    build_frequency_table(impute_value_counts(counts, frequency_fills))
                )
            )

        def fit_categorical() -> tuple[FillValues, LabelEncoder]:
            fills = fit_fill_values_for_type("string")
            return fills, LabelEncoder(
                checkpoint_df(
                    build_label_dictionary(impute_value_counts(counts, fills), n_counts)
                )
            )

        (numeric_fills, frequency_encoder), (categorical_fills, label_encoder) = (
            run_concurrently(counts.sparkSession, fit_numeric, fit_categorical)
        )
        engineered = (
            [
                feature.name
                for feature in get_available_features(types, feature_settings)
            ]
            if feature_settings
            else []
        )
        return cls(
            types,
            numeric_fills | categorical_fills,
            label_encoder,
            frequency_encoder,
            engineered,
        )

    @property
    def feature_names(self) -> list[str]:
        return [*self.input_types, *self.engineered]

    @property
    def _text_inputs(self) -> list[str]:
        return [name for name, dtype in self.input_types.items() if dtype == "string"]

    @property
    def _numeric_inputs(self) -> list[str]:
        return [name for name, dtype in self.input_types.items() if dtype == "double"]

    def restricted_to(self, feature_names: Collection[str]) -> "Preparation":
        """Return a copy restricted to ``feature_names`` and the input columns they depend on."""
        engineered = [name for name in self.engineered if name in feature_names]
        required_cols = {
            *feature_names,
            *(
                name
                for feature in get_features_by_name(*engineered)
                for name in feature.inputs
            ),
        }
        types = {
            name: dtype
            for name, dtype in self.input_types.items()
            if name in required_cols
        }
        return replace(self, input_types=types, engineered=engineered)

    def rows_for(self, restricted: "Preparation", df: DataFrame) -> DataFrame:
        """Adapt ``assemble`` input for ``restricted``, which expects a subset of a request's numeric array."""
        source_cols = self._numeric_inputs
        target_cols = restricted._numeric_inputs
        if NUMBERS not in df.columns or source_cols == target_cols:
            return df
        array_expr = array(
            f"get({NUMBERS}, {source_cols.index(name)})" for name in target_cols
        )
        return with_columns(df, **{NUMBERS: f"CAST({array_expr} AS ARRAY<DOUBLE>)"})

    def _with_inputs(self, df: DataFrame, input_cols: Iterable[str]) -> DataFrame:
        """Add any missing input columns as typed nulls."""
        existing_cols = set(df.columns)
        null_exprs = {
            name: f"CAST(NULL AS {self.input_types[name]})"
            for name in input_cols
            if name not in existing_cols
        }
        return with_columns(df, **null_exprs) if null_exprs else df

    def clean(self, df: DataFrame) -> DataFrame:
        """Impute and label-encode the inputs, keeping one column per field."""
        inputs_df = self._with_inputs(df, self.input_types)
        return self.codes.transform(
            fill_missing(inputs_df, self.fill_values), self._text_inputs
        )

    def clean_joined(self, transactions: DataFrame, identity: DataFrame) -> DataFrame:
        """Equivalent to ``clean`` on the joined tables, but encodes identity strings first, while rows are narrow."""
        identity_only_cols = set(identity.columns) - set(transactions.columns)
        identity_fills = {
            name: self.fill_values[name]
            for name in self._text_inputs
            if name in identity_only_cols
        }
        null_row_df = self._with_inputs(
            identity.sparkSession.range(1, numPartitions=1).drop("id"), identity_fills
        )
        encoded_df, unmatched_df = (
            self.codes.transform(fill_missing(df, identity_fills), identity_fills)
            for df in (identity, null_row_df)
        )
        fill_exprs = {
            name: fill_missing_expr(name, value)
            for name, value in self.fill_values.items()
        }
        fill_exprs |= {
            name: f"coalesce({quote(name)}, {code})"
            for name, code in zip(identity_fills, unmatched_df.first())
        }
        joined_df = self._with_inputs(
            join_identity(transactions, encoded_df), self.input_types
        )
        unencoded_cols = [
            name for name in self._text_inputs if name not in identity_fills
        ]
        return self.codes.transform(
            with_columns(joined_df, **fill_exprs), unencoded_cols
        )

    def request_rows(
        self, parsed_df: DataFrame, keep_cols: Sequence[str], fields: Sequence[str] = ()
    ) -> DataFrame:
        """Flatten valid requests into input for ``assemble``, including ``keep_cols`` and any extra ``fields``.

        Numeric values stay in an array. Unpacking hundreds of them only to repack them would
        generate more code than the JVM compiles.
        """
        unpacked_cols = {
            *fields,
            *self._text_inputs,
            *(
                name
                for f in get_features_by_name(*self.engineered)
                for name in f.inputs
            ),
        }
        return flatten(
            parsed_df,
            keep_cols,
            [name for name in FIELDS if name in unpacked_cols],
            self._numeric_inputs,
        )

    def assemble(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols`` unchanged, plus a ``features`` column in ``feature_names`` order.

        Feature engineering runs after imputation and before encoding. Remaining missing values become 0.
        Features are packed if ``df`` comes from ``pack_inputs``, and are arrays otherwise.
        """
        return (
            self._assemble_packed(df, keep_cols)
            if PACKED_COLUMN in df.columns
            else self._assemble_arrays(df, keep_cols)
        )

    def _assemble_packed(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        packed_cols = get_packed_columns(df)
        unpacked_prep = replace(
            self,
            input_types={
                name: dtype
                for name, dtype in self.input_types.items()
                if name not in packed_cols
            },
        )
        fills = [self.fill_values.get(name) or 0.0 for name in packed_cols]
        positions = {
            name: index
            for index, name in enumerate([*packed_cols, *unpacked_prep.input_types])
        }
        order = [
            *map(positions.get, self.input_types),
            *range(len(positions), len(positions) + len(self.engineered)),
        ]
        assembled_df = unpacked_prep._assemble_arrays(df, [*keep_cols, PACKED_COLUMN])
        return assembled_df.withColumn(
            FEATURES, select_packed([PACKED_COLUMN, FEATURES], order, fills)
        ).drop(PACKED_COLUMN)

    def _assemble_arrays(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        features = get_features_by_name(*self.engineered)
        encode_exprs = {
            name: self.codes.expression(
                name, fill_missing_expr(name, self.fill_values[name])
            )
            for name in self._text_inputs
        }
        lookup_cols = [name for name, expr in encode_exprs.items() if expr is None]
        required_cols = dict.fromkeys(
            [*lookup_cols, *(name for feature in features for name in feature.inputs)]
        )

        # Pack columns that need no lookup join into arrays up front, so the joins run on narrow rows.
        array_inputs = {
            "_filled": self._numeric_inputs,
            "_codes": [name for name in encode_exprs if name not in lookup_cols],
        }
        narrow_df = self._with_inputs(
            df,
            (
                [*required_cols, *encode_exprs]
                if NUMBERS in df.columns
                else self.input_types
            ),
        ).selectExpr(
            f"struct({names(keep_cols)}) AS _kept",
            *alias_expressions(
                {
                    name: fill_missing_expr(name, self.fill_values[name])
                    for name in required_cols
                }
            ),
            f"{self._filled_numbers(df)} AS _filled",
            f"CAST({array(encode_exprs[name] for name in array_inputs['_codes'])} AS ARRAY<DOUBLE>) AS _codes",
        )
        array_by_input = {
            name: array_col
            for array_col, inputs in array_inputs.items()
            for name in inputs
        }
        segments = []
        for array_col, group in groupby(self.input_types, array_by_input.get):
            if array_col:
                segments.append(
                    f"slice({array_col}, {array_inputs[array_col].index(next(group)) + 1}, {len(list(group)) + 1})"
                )
            else:
                segments.append(_to_double_array(group))
        encoded_df = self.codes.transform(
            add_features(narrow_df, features, self.frequencies), lookup_cols
        )
        segments.append(_with_codegen_barrier(_to_double_array(self.engineered)))
        return encoded_df.selectExpr(
            "_kept.*", f"concat({', '.join(segments)}) AS {FEATURES}"
        )

    def _filled_numbers(self, df: DataFrame) -> str:
        fills = {name: self.fill_values[name] or 0.0 for name in self._numeric_inputs}
        if NUMBERS in df.columns:
            return f"zip_with({NUMBERS}, array({literals(fills.values())}), (x, fill) -> coalesce(x, fill))"
        array_expr = array(
            fill_missing_expr(name, value) for name, value in fills.items()
        )
        return (
            _with_codegen_barrier(array_expr)
            if len(fills) <= _MAX_CODEGEN_WIDTH
            else array_expr
        )

    def save(self, path: str) -> None:
        """Write the label dictionary and frequency table as Parquet, and the remaining metadata as JSON."""
        spark = self.codes.table.sparkSession
        run_concurrently(
            spark,
            lambda: write_parquet(self.codes.table, f"{path}/dictionary"),
            lambda: write_parquet(self.frequencies.table, f"{path}/frequencies"),
        )
        metadata = {
            "input_types": self.input_types,
            "fill_values": self.fill_values,
            "engineered": self.engineered,
        }
        files.write_json_record(spark, f"{path}/preparation.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preparation":
        metadata = files.read_json_record(spark, f"{path}/preparation.json")
        label_encoder, frequency_encoder = run_concurrently(
            spark,
            lambda: LabelEncoder(
                spark.read.schema(_DICTIONARY_SCHEMA).parquet(f"{path}/dictionary")
            ),
            lambda: FrequencyEncoder(
                spark.read.schema(_FREQUENCY_SCHEMA).parquet(f"{path}/frequencies")
            ),
        )
        return cls(codes=label_encoder, frequencies=frequency_encoder, **metadata)
