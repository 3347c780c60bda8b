"""Type resolution and column promotion for extra source fields outside a table's base schema.

Parsers pass these fields in two columns. ``other_fields`` maps each name to its raw string value.
``text_fields`` lists the fields the source marked as strings (e.g. quoted in JSON), which match no other type.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    bool_and,
    coalesce,
    col,
    count,
    explode,
    lit,
    map_filter,
    when,
)
from pyspark.sql.types import StructType

from scorebook.functions.columns import concat_matching_names
from scorebook.functions.parsing import PARSERS
from scorebook.operators.schema import SchemaError

FIELD_COLUMNS = ("other_fields", "text_fields")
_INFERRED_TYPES = ("boolean", "bigint", "double")


@dataclass(frozen=True)
class FurtherTypes:
    """The ``declared`` types of extra columns, by stored name. Undeclared columns are strings unless ``infer`` is set.

    Inference picks the first of boolean, bigint and double that matches all values in a load.
    """

    declared: Mapping[str, str] = field(default_factory=dict)
    infer: bool = False

    def __post_init__(self):
        if unsupported := set(self.declared.values()) - {"string", *PARSERS}:
            raise SchemaError(
                f"further columns can't be of type {', '.join(sorted(unsupported))}"
            )

    def as_stored_in(
        self, schema: StructType, base_cols: Collection[str]
    ) -> "FurtherTypes":
        """Return the types for appending to a table, treating its extra columns' existing types as declared."""
        stored = {column.name: column.dataType.simpleString() for column in schema}
        extra = {
            name: dtype
            for name, dtype in stored.items()
            if name not in base_cols and dtype in ("string", *PARSERS)
        }
        return replace(self, declared={**self.declared, **extra})

    def unfit_names(self) -> Column:
        """Return the names of fields whose value doesn't match their declared type, or '' if there are none."""
        non_string_types = {
            name: dtype for name, dtype in self.declared.items() if dtype != "string"
        }
        fields = col("other_fields")
        return concat_matching_names(
            {
                name: ~_matches_type(lit(name), fields[name], dtype)
                for name, dtype in non_string_types.items()
            }
        )


AS_TEXT = FurtherTypes()


def promote_fields(df: DataFrame, types: FurtherTypes = AS_TEXT) -> DataFrame:
    """Replace ``other_fields`` and ``text_fields`` with one column per declared or observed field.

    The map is retained only for observed fields that can't be promoted: those whose name is empty,
    collides with an existing column, or starts with an underscore (reserved for helper columns).
    """
    name, text = col("name"), col("text")
    candidates = [
        when((count(text) > 0) & bool_and(_matches_type(name, text, dtype)), dtype)
        for dtype in _INFERRED_TYPES
    ]
    inferred_type = coalesce(*(candidates if types.infer else []), lit("string"))
    values_df = df.select("text_fields", explode("other_fields").alias("name", "text"))
    observed_types = dict(sorted(values_df.groupBy(name).agg(inferred_type).collect()))

    dtypes = {
        name: types.declared.get(name) or observed_types[name]
        for name in (*types.declared, *observed_types)
    }
    promoted_names = [
        name for name in dtypes if name[:1] not in ("", "_") and name not in df.columns
    ]
    parsed_cols = [
        _parse(col("other_fields")[name], dtypes[name]).alias(name)
        for name in promoted_names
    ]
    promoted_df = df.select("*", *parsed_cols).drop("text_fields")
    if not (remaining := sorted(set(observed_types) - set(promoted_names))):
        return promoted_df.drop("other_fields")
    return promoted_df.withColumn(
        "other_fields", map_filter("other_fields", lambda name, _: name.isin(remaining))
    )


def _parse(text: Column, dtype: str) -> Column:
    return text if dtype == "string" else PARSERS[dtype](text)


def _matches_type(name: Column, text: Column, dtype: str) -> Column:
    return text.isNull() | (
        PARSERS[dtype](text).isNotNull() & ~array_contains("text_fields", name)
    )
