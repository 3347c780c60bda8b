"""Column name sanitization, schema alignment and type parsing for data without a fixed schema."""

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, transform
from pyspark.sql.types import StructType

from scorebook.functions.columns import column, concat_matching_names
from scorebook.functions.parsing import PARSERS, Parser


class SchemaError(ValueError):
    """Raised when a DataFrame's columns are incompatible with the target table."""


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty and can prune from the query plan."""
    return (
        spark.range(1)
        .select(*[lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Replace dots in column names with underscores, raising ``SchemaError`` on case-insensitive collisions."""
    sanitized_names = [name.replace(".", "_") for name in df.columns]
    collisions = [
        name
        for name, count in Counter(map(str.lower, sanitized_names)).items()
        if count > 1
    ]
    if collisions:
        raise SchemaError(
            f"more than one column would be stored as: {', '.join(collisions)}"
        )
    return df if sanitized_names == df.columns else df.toDF(*sanitized_names)


def align_to_schema(
    df: DataFrame, schema: StructType, add_columns: bool = False
) -> DataFrame:
    """Reorder and cast columns to ``schema``, matching names case-insensitively. Missing columns are null.

    Extra columns are appended if ``add_columns`` is set; otherwise they raise ``SchemaError``.
    """
    if [(field.name, field.dataType) for field in df.schema] == [
        (field.name, field.dataType) for field in schema
    ]:
        return df
    source_cols = {name.lower(): column(name) for name in df.columns}
    target_names = {name.lower() for name in schema.names}
    extra_cols = [name for name in df.columns if name.lower() not in target_names]
    if extra_cols and not add_columns:
        raise SchemaError(f"the table lacks the columns: {', '.join(extra_cols)}")
    aligned_cols = [
        source_cols.get(field.name.lower(), lit(None))
        .cast(field.dataType)
        .alias(field.name)
        for field in schema
    ]
    return df.select(*aligned_cols, *map(column, extra_cols))


def with_typed_columns(
    df: DataFrame,
    raw_values: Column,
    dtypes: Mapping[str, str],
    parsers: Mapping[str, Parser] = PARSERS,
) -> DataFrame:
    """Add one column per entry of ``dtypes``, parsed from the same position in the ``raw_values`` array.

    An additional ``malformed`` column lists the columns that failed to parse, or is '' if none did.
    """
    # Apply each parser once to an array of its columns. Inlining it per column would make the generated
    # method too large for the JVM to compile, and parsing several times slower.
    raw_cols = {name: col("_texts")[index] for index, name in enumerate(dtypes)}
    parsed_cols, parsed_arrays = {}, {}
    for dtype in sorted(set(dtypes.values()) - {"string"}):
        names = [name for name in dtypes if dtypes[name] == dtype]
        parsed_arrays[f"_{dtype}"] = transform(
            array(*[raw_cols[name] for name in names]), parsers[dtype]
        )
        parsed_cols.update(
            {name: col(f"_{dtype}")[index] for index, name in enumerate(names)}
        )
    typed_cols = [parsed_cols.get(name, raw_cols[name]).alias(name) for name in dtypes]
    malformed = concat_matching_names(
        {
            name: raw_cols[name].isNotNull() & parsed_cols[name].isNull()
            for name in dtypes
            if name in parsed_cols
        }
    )
    return (
        df.withColumn("_texts", raw_values)
        .withColumns(parsed_arrays)
        .select(*df.columns, *typed_cols, malformed.alias("malformed"))
    )
