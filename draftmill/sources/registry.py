"""The field registry: the expected fields of each feed, with their data types and maximum widths."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, try_element_at

from draftmill.functions.literals import typed_literal
from draftmill.schemas import Field
from draftmill.sources.tables import read_table

# The registry is configuration that gets embedded in query plans, so its size is checked on load.
MAX_FIELDS = 10_000

_FIELD_TYPE = "struct<name: string, column: string, data_type: string, max_width: int>"


class Registry:
    """The declared fields of every endpoint."""

    def __init__(self, fields_by_endpoint: Mapping[str, Sequence[Field]]):
        self._fields = {
            endpoint: tuple(fields) for endpoint, fields in fields_by_endpoint.items()
        }

    @classmethod
    def from_table(cls, df: DataFrame) -> Registry:
        """Load the registry from a table with one row per endpoint and field."""
        rows = df.take(MAX_FIELDS + 1)
        if len(rows) > MAX_FIELDS:
            raise ValueError(f"the field registry has more than {MAX_FIELDS} rows")
        fields_by_endpoint = defaultdict(list)
        for row in dict.fromkeys(rows):
            fields_by_endpoint[row.endpoint].append(
                Field(row.field_name, row.column_name, row.data_type, row.max_width)
            )
        return cls(fields_by_endpoint)

    @property
    def endpoints(self) -> list[str]:
        return list(self._fields)

    def fields(self, endpoint: str) -> tuple[Field, ...]:
        """Return the endpoint's fields, or an empty tuple if it is not registered."""
        return self._fields.get(endpoint, ())

    def with_default_width(self, width: int) -> Registry:
        """Return a copy of the registry with `width` applied to text fields that have no `max_width`."""

        def apply_default_width(field: Field) -> Field:
            return (
                replace(field, max_width=width)
                if field.is_text and field.max_width is None
                else field
            )

        return Registry(
            {
                endpoint: list(map(apply_default_width, fields))
                for endpoint, fields in self._fields.items()
            }
        )

    def declared_fields(self) -> Column:
        """Return the fields for each row's `endpoint` as an array of structs matching `Field`."""
        fields_by_endpoint = {
            endpoint: list(map(asdict, fields))
            for endpoint, fields in self._fields.items()
        }
        fields_map = typed_literal(
            fields_by_endpoint, f"map<string, array<{_FIELD_TYPE}>>"
        )
        return coalesce(try_element_at(fields_map, "endpoint"), array())

    def width_limits(self, df: DataFrame) -> dict[str, Column]:
        """Map each registered text column in `df` to its maximum width for the row's `endpoint`, or null."""
        widths_by_column = defaultdict(dict)
        for endpoint, fields in self._fields.items():
            for field in fields:
                if field.is_text and field.column in df.columns:
                    widths_by_column[field.column][endpoint] = field.max_width
        return {
            column: try_element_at(
                typed_literal(widths_by_endpoint, "map<string, int>"), "endpoint"
            )
            for column, widths_by_endpoint in widths_by_column.items()
        }


def read_registry(spark: SparkSession, data_dir: str) -> Registry:
    """Load the registry from the `field_registry` input table."""
    return Registry.from_table(read_table(spark, data_dir, "field_registry"))
