"""Builders for the DuckDB reference SQL that defines each query's expected result.

The SQL favours simplicity, applies batches sequentially and shares no code with the Spark jobs.
Functions that build queries return them as parenthesised subqueries.
"""

from collections.abc import Mapping, Sequence

# Source-to-silver column name mapping for each table. The first column is the key.
SILVER_NAMES = {
    "clientes": {
        "idcliente": "idcustomer",
        "flemail": "hasemail",
        "fltwitch": "usestwitch",
        "flyoutube": "usesyoutube",
        "flbluesky": "usesbluesky",
        "flinstagram": "hasinstagram",
        "qtdepontos": "amountpoints",
        "dtcriacao": "datecreate",
        "dtatualizacao": "dateupdate",
    },
    "transacoes": {
        "idtransacao": "idtransaction",
        "idcliente": "idcustomer",
        "dtcriacao": "datecreate",
        "qtdepontos": "amountpoints",
        "descsistemaorigem": "systemoccurredtransaction",
    },
    "transacao_produto": {
        "idtransacaoproduto": "idproducttransaction",
        "idtransacao": "idtransaction",
        "idproduto": "idproduct",
        "qtdeproduto": "amountproduct",
        "vlproduto": "valueproduct",
    },
}
SILVER_TABLE = {
    "clientes": "customers",
    "transacoes": "transactions",
    "transacao_produto": "product_transaction",
}
ORDER_COLUMN = {
    "clientes": "dtatualizacao",
    "transacoes": "dtcriacao",
    "transacao_produto": "vlproduto",
}
TEXT_FIELDS = {
    "idcliente",
    "idtransacao",
    "idtransacaoproduto",
    "descsistemaorigem",
    "op",
}
TIME_FIELDS = {"dtcriacao", "dtatualizacao"}

FIELDS = {table: list(names) for table, names in SILVER_NAMES.items()}
KEY = {table: names[0] for table, names in FIELDS.items()}

WEIGHT = """CASE WHEN _change_type IN ('insert', 'update_postimage') THEN 1
                 WHEN _change_type IN ('delete', 'update_preimage') THEN -1 ELSE 0 END"""


def fields(table: str) -> str:
    return ", ".join(FIELDS[table])


def aliased_fields(table: str) -> str:
    return ", ".join(
        f"{name} AS {alias}" for name, alias in SILVER_NAMES[table].items()
    )


def for_each_table(template: str) -> str:
    """Render a SQL template with each source's table, key and fields, and union the results."""
    queries = (
        template.format(table=name, key=KEY[name], fields=fields(name))
        for name in FIELDS
    )
    return "(" + " UNION ALL ".join(f"({query})" for query in queries) + ")"


def greatest(relation: str, per: str, order: Sequence[str]) -> str:
    """Select the top row of each ``per`` partition, by ``order`` descending with nulls last."""
    order_by = ", ".join(f"{expr} DESC NULLS LAST" for expr in order)
    return f"(FROM {relation} QUALIFY row_number() OVER (PARTITION BY {per} ORDER BY {order_by}) = 1)"


def split_line(separator: str) -> str:
    """Build an expression that splits ``line_text`` into a list of unquoted values."""
    pattern = f"""'("[^"]*"|[^{separator}]*){separator}'"""
    return rf"""list_transform(regexp_extract_all(line_text || '{separator}', {pattern}, 1),
                               lambda v: regexp_replace(v, '^"(.*)"$', '\1'))"""


def cast_field(expr: str, field: str) -> str:
    """Cast the string expression ``expr`` to the field's type, giving null if empty or invalid."""
    if field in TEXT_FIELDS:
        return f"nullif({expr}, '')"
    pattern, dtype = r"[+-]?\d+", "INTEGER"
    if field in TIME_FIELDS:
        pattern = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?"
        dtype = "TIMESTAMP"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS {dtype}) END"


def csv_snapshot(table: str) -> str:
    header_filter = (
        "QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_seq) > 1"
    )
    return _csv_rows("full_load_lines", table, ";", header_filter)


def csv_changes(table: str) -> str:
    return _csv_rows("cdc_lines", table, ",", "")


def _csv_rows(lines_table: str, table: str, separator: str, qualify: str) -> str:
    columns = [*FIELDS[table], "op"]
    select_list = ", ".join(
        f"{cast_field(f'v[{i}]', name)} AS {name}" for i, name in enumerate(columns, 1)
    )
    return f"""(
        SELECT {select_list}, * EXCLUDE (v) FROM (
            SELECT *, {split_line(separator)} AS v FROM {lines_table}
            WHERE table_name = '{table}' AND trim(line_text, ' ') <> '' {qualify}))"""


def merge_steps(
    start: str,
    winners: str,
    columns: Sequence[str],
    key: Sequence[str],
    delete: str = "c.op = 'D'",
    update: str = "c.op = 'U'",
    assign: Mapping[str, str] | None = None,
) -> str:
    """Select the table state after each merge ``step``; ``steps_left`` counts remaining batches.

    ``winners`` must be deduplicated to one change per ``batch_no`` and key. In ``delete``,
    ``update`` and ``assign``, ``c`` is the alias of the change and ``s`` that of the target row.
    """
    column_list = ", ".join(columns)
    join_condition = " AND ".join(f"s.{name} = c.{name}" for name in key)
    assignments = {name: f"c.{name}" for name in columns} | dict(assign or {})
    merged_cols = ", ".join(
        f"CASE WHEN {update} THEN {assignments[col]} ELSE s.{col} END"
        for col in columns
    )
    return f"""(
        WITH RECURSIVE
        batches AS MATERIALIZED (
            SELECT *, dense_rank() OVER (ORDER BY batch_no) AS step FROM {winners}),
        first_state AS (
            SELECT true AS is_row, {column_list} FROM {start} UNION ALL BY NAME SELECT false AS is_row),
        states AS (
            SELECT 0::BIGINT AS step, (SELECT count(DISTINCT step) FROM batches) AS steps_left, *
            FROM first_state
            UNION ALL (
                SELECT s.step + 1, s.steps_left - 1, s.is_row, {merged_cols}
                FROM states s LEFT JOIN batches c ON c.step = s.step + 1 AND {join_condition}
                WHERE s.steps_left > 0 AND ({delete}) IS NOT TRUE
                UNION ALL
                SELECT c.step, clock.steps_left - 1, true, {", ".join(f"c.{col}" for col in columns)}
                FROM batches c JOIN states clock ON NOT clock.is_row AND c.step = clock.step + 1
                WHERE c.op IN ('I', 'U') AND NOT EXISTS (FROM states s WHERE {join_condition})))
        SELECT step, steps_left, {column_list} FROM states WHERE is_row)"""


def last_step(steps: str) -> str:
    return f"(SELECT * EXCLUDE (step, steps_left) FROM {steps} WHERE steps_left = 0)"


def first_load(table: str) -> str:
    return f"(SELECT *, NULL::VARCHAR AS op FROM {table}_full)"


def winners(
    table: str, changes: str | None = None, key: Sequence[str] | None = None
) -> str:
    """Deduplicate typed CDC records, keeping the highest-ranked change per batch and key."""
    partition_by = ", ".join(["batch_no", *(key or [KEY[table]])])
    return greatest(
        changes or f"{table}_cdc", partition_by, [ORDER_COLUMN[table], "change_seq"]
    )


def as_one_batch(table: str) -> str:
    return f"(SELECT * REPLACE (1 AS batch_no) FROM {table}_cdc)"


def bronze_steps(
    table: str,
    changes: str | None = None,
    key: Sequence[str] | None = None,
    **conditions: str,
) -> str:
    columns = [*FIELDS[table], "op"]
    deduplicated = winners(table, changes, key)
    return merge_steps(
        first_load(table), deduplicated, columns, key or [KEY[table]], **conditions
    )


def bronze(
    table: str,
    changes: str | None = None,
    key: Sequence[str] | None = None,
    **conditions: str,
) -> str:
    """Select the final state of a bronze table built from the typed snapshot and CDC records."""
    return last_step(bronze_steps(table, changes, key, **conditions))


def bronze_feed(table: str) -> str:
    """Select the bronze change feed for the initial load and merges, without commit timestamps."""
    join_condition = f"s.step = c.step AND s.{KEY[table]} = c.{KEY[table]}"
    return f"""(
        WITH states AS MATERIALIZED {bronze_steps(table)},
        counted AS (
            SELECT {fields(table)}, op, dense_rank() OVER (ORDER BY batch_no) - 1 AS step
            FROM {winners(table)})
        SELECT {fields(table)}, op, 'insert' AS _change_type, step AS _commit_version
        FROM states WHERE step = 0
        UNION ALL
        SELECT s.* EXCLUDE (step, steps_left), if(c.op = 'D', 'delete', 'update_preimage'),
               c.step + 1
        FROM states s JOIN counted c ON {join_condition} WHERE c.op IN ('U', 'D')
        UNION ALL
        SELECT c.* EXCLUDE (step), if(s.step IS NULL, 'insert', 'update_postimage'), c.step + 1
        FROM counted c LEFT JOIN states s ON {join_condition}
        WHERE c.op = 'U' OR (c.op = 'I' AND s.step IS NULL))"""


def bronze_from_csv(table: str) -> str:
    columns = [*FIELDS[table], "op"]
    order = [ORDER_COLUMN[table], "list_position(['I', 'U', 'D'], op)", *columns]
    deduplicated = greatest(csv_changes(table), f"batch_no, {KEY[table]}", order)
    return last_step(
        merge_steps(csv_snapshot(table), deduplicated, columns, [KEY[table]])
    )


def feed_first_load(table: str) -> str:
    is_initial_load = "_commit_version = 0 AND _change_type = 'insert'"
    return f"(SELECT {fields(table)} FROM {table}_feed WHERE {is_initial_load})"


def feed_contents(table: str, versions: str = "true") -> str:
    """Reconstruct table rows from the net effect of the change feed in the given versions."""
    return f"""(
        SELECT {fields(table)} FROM (
            SELECT {fields(table)}, unnest(range(sum({WEIGHT})::BIGINT))
            FROM {table}_feed WHERE {versions} GROUP BY {fields(table)}))"""


def feed_current_rows(table: str) -> str:
    """Select the latest change feed record for each non-null key, excluding deleted keys."""
    changes = f"""(FROM {table}_feed WHERE {KEY[table]} IS NOT NULL
                  AND _change_type IN ('insert', 'update_postimage', 'delete'))"""
    latest_changes = greatest(changes, KEY[table], ["_commit_version", "feed_seq"])
    return f"(FROM {latest_changes} WHERE _change_type <> 'delete')"


def silver(
    table: str, start: str, versions: str = "true", batch: str = "_commit_version"
) -> str:
    """Select the silver table produced by merging the given change feed versions into ``start``."""
    changes = f"""(
        SELECT * EXCLUDE (op), {batch} AS batch_no,
               CASE _change_type WHEN 'insert' THEN 'I' WHEN 'update_postimage' THEN 'U'
                                 WHEN 'delete' THEN 'D' END AS op
        FROM {table}_feed WHERE _change_type <> 'update_preimage' AND {versions})"""
    order = ["_commit_timestamp", "_commit_version", "feed_seq"]
    deduplicated = greatest(changes, f"batch_no, {KEY[table]}", order)
    merged = last_step(merge_steps(start, deduplicated, FIELDS[table], [KEY[table]]))
    return f"(SELECT {aliased_fields(table)} FROM {merged})"


def silver_caught_up(table: str) -> str:
    """Select a silver table with all changes after the initial load merged as one batch."""
    return silver(
        table, feed_first_load(table), versions="_commit_version > 0", batch="1"
    )
