"""Infer CSV column types from all values rather than a sample.

Each value maps to a bitmask of its compatible types. The types compatible with a file or a whole directory are the
bitwise AND of those masks, which supports partial aggregation within each task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from loanloom.functions.casts import ISO_DATE, NUMBER_PATTERN
from loanloom.functions.expressions import aliased_columns
from loanloom.operators.relational import create_small_dataframe
from loanloom.sources.csv_headers import CsvFile
from loanloom.sources.csv_reader import column_name

# In order of preference. String is compatible with every value and needs no bit.
_TYPE_BITS = {"boolean": 1, "bigint": 2, "double": 4, "date": 8, "timestamp": 16}
_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

_COMPATIBLE_TYPES_MASK = rf"""CASE
    WHEN value RLIKE r'\A-?[0-9]{{1,18}}\z' THEN {_TYPE_BITS["bigint"] | _TYPE_BITS["double"]}
    WHEN value RLIKE r'\A{NUMBER_PATTERN}\z' THEN {_TYPE_BITS["double"]}
    WHEN value RLIKE r'\A(?!0000){ISO_DATE}([ T]{_TIME_PATTERN})?\z' AND try_cast(left(value, 10) AS DATE) IS NOT NULL
        THEN IF(length(value) = 10, {_TYPE_BITS["date"] | _TYPE_BITS["timestamp"]}, {_TYPE_BITS["timestamp"]})
    WHEN value RLIKE r'\A(?i:true|false)\z' THEN {_TYPE_BITS["boolean"]}
    ELSE 0
END"""

_PREFERRED_TYPE = "CASE {} WHEN fitting = 0 THEN 'string' END".format(
    " ".join(
        f"WHEN fitting & {bit} > 0 THEN '{name}'" for name, bit in _TYPE_BITS.items()
    )
)


def infer_file_types(df: DataFrame, files: Sequence[CsvFile]) -> DataFrame:
    """Infer `file_type` and count non-null values (`filled`) per file and header name from the valid rows in `df`."""
    header_names = sorted({name for file in files for name in file.header})
    structs = ", ".join(
        f"named_struct('column_name', '{name}', 'value', `{column_name(name)}`)"
        for name in header_names
    )
    column_stats = (
        df.selectExpr(
            "filename",
            f"inline(CAST(array({structs}) AS ARRAY<STRUCT<column_name STRING, value STRING>>))",
        )
        .where("value IS NOT NULL")
        .groupBy("filename", "column_name")
        .agg(
            *aliased_columns(
                filled="count(*)", fitting=f"bit_and({_COMPATIBLE_TYPES_MASK})"
            )
        )
    )
    headers = create_small_dataframe(
        df.sparkSession,
        [(file.name, file.header) for file in files],
        "filename string, header array<string>",
    )
    return (
        headers.selectExpr("filename", "explode(array_distinct(header)) AS column_name")
        .join(column_stats, ["filename", "column_name"], "left")
        .select(
            "filename",
            "column_name",
            "fitting",
            *aliased_columns(filled="coalesce(filled, 0)", file_type=_PREFERRED_TYPE),
        )
    )


def infer_table_types(file_types_df: DataFrame) -> dict[str, str | None]:
    """Widen the result of `infer_file_types` to one type per header name, or None for an all-null column."""
    widened = file_types_df.groupBy("column_name").agg(
        *aliased_columns(fitting="bit_and(fitting)")
    )
    return dict(widened.selectExpr("column_name", _PREFERRED_TYPE).collect())


def apply_types(df: DataFrame, types: Mapping[str, str | None]) -> DataFrame:
    """Cast the string columns of `df` to the types from `infer_table_types`."""
    target_types = {column_name(name): dtype for name, dtype in types.items()}
    return df.selectExpr(
        *(
            f"CAST(`{name}` AS {target_types.get(name) or 'string'}) AS `{name}`"
            for name in df.columns
        )
    )
