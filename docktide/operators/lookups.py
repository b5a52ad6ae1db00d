"""Join a large DataFrame to a much smaller lookup table when the join key may be skewed."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.storage import fits_broadcast, materialize

NUM_SALTS = 64


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table that uses a broadcast join if it ``is_small`` and a salted join otherwise.

    Salting does not rely on adaptive query execution, which by default skips skewed joins followed by an aggregation.
    """

    table: DataFrame
    is_small: bool

    @classmethod
    def of(cls, table: DataFrame) -> "Lookup":
        materialized = materialize(table)
        return cls(materialized, fits_broadcast(materialized))

    def attach(
        self, df: DataFrame, on: Sequence[str] | Column, how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` to the lookup table. Supports inner, left, semi and anti joins.

        A salted join replicates the table ``NUM_SALTS`` times, spreading a hot key across that many tasks. Each row's
        salt is a hash of its values, so partitioning stays deterministic across task retries.
        """
        if self.is_small:
            return df.join(
                F.broadcast(self.table), on if isinstance(on, Column) else list(on), how
            )
        salted = df.withColumn("_salt", F.pmod(F.hash(*df.columns), F.lit(NUM_SALTS)))
        all_salts = F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)))
        if isinstance(on, Column):
            replicated = self.table.withColumn("_copy", all_salts)
            condition = on & (F.col("_salt") == F.col("_copy"))
        else:
            replicated = self.table.withColumn("_salt", all_salts)
            condition = [*on, "_salt"]
        return salted.join(replicated, condition, how).drop("_salt", "_copy")
