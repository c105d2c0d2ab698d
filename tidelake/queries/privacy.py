"""Erasure of deleted customers' data from all stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tidelake.functions.changes import OP, has_known_op
from tidelake.operators.joins import lookup_join, union_all
from tidelake.operators.latest import latest_per_key
from tidelake.plans.erasure import erase
from tidelake.queries import sql
from tidelake.queries.extracts import (
    CUSTOMERS,
    SOURCE_TABLES,
    TRANSACTIONS,
    Extracts,
    get_key_column,
)
from tidelake.session import new_shared_folder


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy all snapshots and CDC logs, excluding deleted customers and their related records.

    Related records are the customers' transactions and product lines. Returns the number of
    removed rows per table and key.
    """
    extracts = Extracts(spark, data_dir)
    tables, key_columns = {}, {}
    for table in SOURCE_TABLES:
        for kind, df in (
            ("full", extracts.snapshot(table)),
            ("cdc", extracts.changes(table)),
        ):
            tables[f"{table}_{kind}"], key_columns[f"{table}_{kind}"] = (
                df,
                get_key_column(table),
            )

    removed = erase(
        tables, _find_ids_to_erase(extracts), new_shared_folder(spark, "cleaned")
    )
    removed_keys = union_all(
        df.select(
            lit(name).alias("table_name"), F.col(key_columns[name]).alias("row_key")
        )
        for name, df in removed.items()
    )
    return removed_keys.groupBy("table_name", "row_key").agg(
        count("*").alias("n_removed")
    )


def _removed_counts_sql(table: str, kind: str) -> str:
    id_cols = [
        name for name in ("idcliente", "idtransacao") if name in sql.FIELDS[table]
    ]
    return f"""
        SELECT '{table}_{kind}' AS table_name, {sql.KEY[table]} AS row_key, count(*) AS n_removed
        FROM {table}_{kind} WHERE {" OR ".join(f"{col} IN (FROM erased_{col})" for col in id_cols)}
        GROUP BY row_key"""


CUSTOMER_ERASURE_SQL = """
    WITH erased_idcliente AS (
        SELECT idcliente FROM clientes_cdc WHERE op IN ('I', 'U', 'D')
        GROUP BY idcliente HAVING last(op ORDER BY batch_no, change_seq) = 'D'),
    erased_idtransacao AS (
        SELECT idtransacao FROM (FROM transacoes_full UNION ALL BY NAME FROM transacoes_cdc)
        WHERE idcliente IN (FROM erased_idcliente))
""" + " UNION ALL ".join(
    _removed_counts_sql(table, kind)
    for table in SOURCE_TABLES
    for kind in ("full", "cdc")
)


def _find_ids_to_erase(extracts: Extracts) -> dict[str, DataFrame]:
    """Return IDs of customers whose last change is a delete and of all transactions they ever had."""
    order = ["batch_no", "change_seq"]
    changes = (
        extracts.changes(CUSTOMERS)
        .filter(has_known_op())
        .select("idcliente", *order, OP)
    )
    latest_changes = latest_per_key(changes, "idcliente", order)
    customer_ids = latest_changes.filter(F.col(OP) == "D").select("idcliente")
    txn_history = union_all(
        [extracts.snapshot(TRANSACTIONS), extracts.changes(TRANSACTIONS)]
    )
    txn_ids = lookup_join(txn_history, customer_ids, "idcliente", "left_semi").select(
        "idtransacao"
    )
    return {"idcliente": customer_ids, "idtransacao": txn_ids.distinct()}
