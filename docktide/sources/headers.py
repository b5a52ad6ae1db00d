"""Map CSV fields to columns by name when headers differ between files.

With an explicit schema, Spark maps fields by position and silently swaps the columns of a reordered file. This module
parses lines into positional fields, then joins each file's header to resolve the position of each column.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.operators.lookups import Lookup
from docktide.storage import fits_broadcast

# Quotes inside a quoted field are escaped by doubling; backslashes are literal.
CSV_DIALECT = {"escape": '"'}
# Field values that are treated as null.
MISSING_VALUES = ("", "NA", "N/A", "NULL", "NaN")
BYTE_ORDER_MARK = "\ufeff"


@dataclass(frozen=True)
class FileHeaders(Lookup):
    """Lookup table of ``header`` lines, keyed by the columns that identify each file."""

    files: int
    width: int

    @classmethod
    def measure(cls, headers_df: DataFrame) -> "FileHeaders":
        file_count, max_commas = headers_df.agg(
            F.count("*"), F.max(F.regexp_count("header", F.lit(",")))
        ).first()
        return cls(
            headers_df, fits_broadcast(headers_df), file_count, (max_commas or 0) + 1
        )

    @property
    def field_names(self) -> list[str]:
        return [f"field_{position}" for position in range(self.width)]

    @property
    def field_schema(self) -> str:
        return ", ".join(f"{name} string" for name in self.field_names)

    def split(self, lines: DataFrame, column: str = "line") -> DataFrame:
        """Replace a column of CSV lines with its parsed positional fields."""
        fields = F.from_csv(column, self.field_schema, CSV_DIALECT)
        return lines.select(*lines.drop(column).columns, F.inline(F.array(fields)))

    def bind(
        self,
        rows: DataFrame,
        file_key: Sequence[str],
        column_mapping: Mapping[str, str],
        header_name: Callable[[Column], Column] = lambda text: text,
    ) -> DataFrame:
        """Select named string columns from positional fields; absent columns and missing values become null.

        ``column_mapping`` maps header names to output names. Rows from files without a header are dropped.
        """
        headers_without_bom = self.table.withColumn(
            "header", F.regexp_replace("header", f"^{BYTE_ORDER_MARK}", "")
        )
        header_names = F.array(
            *(header_name(F.col(field)) for field in self.field_names)
        )
        positions = self.split(headers_without_bom, "header").select(
            *file_key,
            *(
                (F.array_position(header_names, header) - 1).cast("int").alias(name)
                for header, name in column_mapping.items()
            ),
        )
        fields = rows.select(*file_key, F.array(*self.field_names).alias("fields"))
        joined = Lookup(positions, self.is_small).attach(fields, file_key)
        values = (
            unless_missing(F.get("fields", name)).alias(name)
            for name in column_mapping.values()
        )
        return joined.select(*file_key, *values)


def unless_missing(field: Column) -> Column:
    """Return the field's value, or null if it is one of ``MISSING_VALUES``."""
    return F.when(~field.isin(*MISSING_VALUES), field)
