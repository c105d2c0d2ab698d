"""Erase IDs from a set of stored tables by writing filtered copies."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from tidelake.errors import IncompleteErasureError
from tidelake.operators.joins import lookup_join, union_all
from tidelake.session import Scratch, run_in_parallel

# Maps each ID column to a single-column DataFrame of the distinct IDs to erase.
ErasedIds = Mapping[str, DataFrame]


def erase(
    tables: Mapping[str, DataFrame], erased_ids: ErasedIds, output_dir: str
) -> dict[str, DataFrame]:
    """Write each table to ``output_dir/<name>``, excluding rows that contain an erased ID.

    The copies are read back and verified. Returns the removed rows of each table. Deleting the
    original tables is left to their owner. No list of the IDs remains in storage.
    """
    spark = next(iter(tables.values())).sparkSession
    with Scratch() as scratch:
        staged_ids = {column: scratch.table(ids) for column, ids in erased_ids.items()}

        def write_copy(name: str) -> DataFrame:
            retained_df = (
                _flag_erased_rows(tables[name], staged_ids)
                .filter("NOT _erased")
                .drop("_erased")
            )
            retained_df.write.parquet(f"{output_dir}/{name}")
            return spark.read.schema(tables[name].schema).parquet(
                f"{output_dir}/{name}"
            )

        verify_erased(
            dict(zip(tables, run_in_parallel(spark, write_copy, tables))), staged_ids
        )
    flagged_tables = {
        name: _flag_erased_rows(df, erased_ids) for name, df in tables.items()
    }
    return {
        name: df.filter("_erased").drop("_erased")
        for name, df in flagged_tables.items()
    }


def verify_erased(tables: Mapping[str, DataFrame], erased_ids: ErasedIds) -> None:
    """Raise ``IncompleteErasureError`` if any table still contains an erased ID."""
    violations = []
    for column, ids in erased_ids.items():
        existing_ids = union_all(
            df.select(column, lit(name).alias("table"))
            for name, df in tables.items()
            if column in df.columns
        )
        violations.append(
            lookup_join(existing_ids, ids, column, "left_semi").select("table")
        )
    if table_names := sorted(
        row.table for row in union_all(violations).distinct().collect()
    ):
        raise IncompleteErasureError(f"erased ids remain in {table_names}")


def _flag_erased_rows(df: DataFrame, erased_ids: ErasedIds) -> DataFrame:
    flagged = df.withColumn("_erased", lit(False))
    for column in erased_ids.keys() & df.columns:
        flagged = lookup_join(
            flagged, erased_ids[column].withColumn("_listed", lit(True)), column
        )
        flagged = flagged.withColumn("_erased", coalesce("_listed", "_erased")).drop(
            "_listed"
        )
    return flagged
