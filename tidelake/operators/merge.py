"""Implement MERGE with plain joins, returning either the merged rows or their change feed.

A full outer join would be shorter, but Spark can neither broadcast it nor split its skewed keys.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from tidelake.functions.changes import (
    CHANGE_TYPE,
    DELETE,
    INSERT,
    OP,
    POSTIMAGE,
    PREIMAGE,
)
from tidelake.functions.columns import (
    ColumnNames,
    as_column_names,
    quoted,
    exclude_names,
)

NEVER = "false"
ALWAYS = "true"


@dataclass(frozen=True)
class MergeRules:
    """Merge clauses, as SQL conditions over the aliases ``stored`` (target) and ``change`` (source).

    A matched target row takes the first clause that holds, or is left unchanged if none does:

    * ``delete_when`` deletes it;
    * ``replace_when`` replaces all rows for the key with a single row of the change's values;
    * ``update_when`` overwrites it, with ``assign[column]`` if given, else the change's value.

    An unmatched change is inserted if ``insert_when`` holds. That condition and ``replace_when``
    may only reference ``change``. Null keys match only if ``nulls_match`` is set.
    """

    key: ColumnNames
    delete_when: str = NEVER
    replace_when: str = NEVER
    update_when: str = NEVER
    insert_when: str = NEVER
    assign: Mapping[str, str] = field(default_factory=dict)
    nulls_match: bool = False

    def new_value(self, column: str) -> str:
        """Return the SQL expression that an update assigns to ``column``."""
        assignments = {name.lower(): value for name, value in self.assign.items()}
        return assignments.get(column.lower(), f"change.{quoted(column)}")


def change_file_rules(
    key: ColumnNames, guard_by: str | None = None, watched: Sequence[str] = ()
) -> MergeRules:
    """Build rules where D deletes, U upserts, and I inserts only if the key is absent.

    With ``guard_by``, skip target rows whose value in that column is later than the change's.
    With ``watched`` columns, skip updates that would change none of them.
    """
    is_not_stale = ALWAYS
    if guard_by:
        is_not_stale = (
            f"(stored.{quoted(guard_by)} > change.{quoted(guard_by)}) IS NOT TRUE"
        )
    has_changed = (
        f"{_struct_sql('stored', watched)} <> {_struct_sql('change', watched)}"
        if watched
        else ALWAYS
    )
    return MergeRules(
        key,
        delete_when=f"change.{OP} = 'D' AND {is_not_stale}",
        update_when=f"change.{OP} = 'U' AND {is_not_stale} AND {has_changed}",
        insert_when=f"change.{OP} IN ('I', 'U')",
    )


def last_write_wins_rules(key: ColumnNames, order_by: Sequence[str]) -> MergeRules:
    """Build rules that store each key's latest change of any op by ``order_by``; null keys match.

    Deletes are kept as tombstones (op D) for readers to filter out. This prevents an older change
    from restoring the key, so the result is independent of batch boundaries and order.
    """
    is_newer = f"{_struct_sql('change', order_by)} > {_struct_sql('stored', order_by)}"
    return MergeRules(key, update_when=is_newer, insert_when=ALWAYS, nulls_match=True)


def upsert_rules(key: ColumnNames) -> MergeRules:
    """Build rules where D deletes and both I and U upsert, leaving exactly one row for the key."""
    is_upsert = f"change.{OP} IN ('I', 'U')"
    return MergeRules(
        key, f"change.{OP} = 'D'", replace_when=is_upsert, insert_when=is_upsert
    )


def soft_delete_rules(
    key: ColumnNames, fields: Sequence[str], marker_col: str
) -> MergeRules:
    """Build rules where D sets ``marker_col`` but preserves ``fields``; I or U restores the row.

    The changes must also include ``marker_col``: non-null for deletes and null otherwise.
    """
    return MergeRules(
        key,
        update_when=f"change.{OP} IN ('U', IF(stored.{quoted(marker_col)} IS NULL, 'D', 'I'))",
        insert_when=f"change.{OP} IN ('I', 'U')",
        assign={
            name: f"IF(change.{OP} = 'D', stored.{quoted(name)}, change.{quoted(name)})"
            for name in fields
        },
    )


def feed_rules(key: ColumnNames) -> MergeRules:
    """Build the equivalent of :func:`change_file_rules` for change feed row images."""
    return MergeRules(
        key,
        delete_when=f"change.{CHANGE_TYPE} = '{DELETE}'",
        update_when=f"change.{CHANGE_TYPE} = '{POSTIMAGE}'",
        insert_when=f"change.{CHANGE_TYPE} IN ('{INSERT}', '{POSTIMAGE}')",
    )


def sync_rules(key: ColumnNames, keep: str = ALWAYS) -> MergeRules:
    """Build rules that upsert a change if it satisfies ``keep`` and otherwise delete its key."""
    return MergeRules(
        key,
        f"({keep}) IS NOT TRUE",
        update_when=keep,
        insert_when=keep,
        nulls_match=True,
    )


def insert_only_rules(key: ColumnNames) -> MergeRules:
    """Build rules that only insert changes with a new key; null keys match."""
    return MergeRules(key, insert_when=ALWAYS, nulls_match=True)


def additive_rules(key: ColumnNames, measures: Sequence[str]) -> MergeRules:
    """Build rules that add each change's ``measures`` to the target's, dropping all-zero rows."""
    sums = {name: f"stored.{quoted(name)} + change.{quoted(name)}" for name in measures}
    any_nonzero = " OR ".join(f"change.{quoted(name)} <> 0" for name in measures)
    return MergeRules(
        key,
        delete_when=" AND ".join(f"{total} = 0" for total in sums.values()),
        update_when=any_nonzero,
        insert_when=any_nonzero,
        assign=sums,
        nulls_match=True,
    )


def apply_changes(
    target: DataFrame, changes: DataFrame, rules: MergeRules
) -> DataFrame:
    """Return ``target`` merged with ``changes``, which must have at most one row per key.

    Columns that exist only in ``changes`` are ignored.
    """
    changes = changes.withColumn("_hit", lit(True))
    joined = target.alias("stored").join(
        changes.alias("change"), _skew_join_condition(rules), "left"
    )
    is_removed = f"_hit AND (({rules.delete_when}) OR ({rules.replace_when}))"
    is_updated = f"_hit AND ({rules.update_when})"
    select_exprs = [
        f"IF({is_updated}, {rules.new_value(name)}, stored.{quoted(name)}) AS {quoted(name)}"
        for name in target.columns
    ]
    retained_df = joined.filter(f"({is_removed}) IS NOT TRUE").selectExpr(*select_exprs)
    return retained_df.union(
        _added(target, changes, rules).selectExpr(*map(quoted, target.columns))
    )


def row_changes(
    target: DataFrame,
    changes: DataFrame,
    rules: MergeRules,
    carry: Sequence[str] = (),
    fits_one_task: bool = False,
) -> DataFrame:
    """Return the merge's change feed: one image per row added to or removed from ``target``.

    ``carry`` lists target metadata columns missing from the changes; they are null in added rows.

    Matched rows and unmatched changes are found with separate joins, so that skewed target keys
    can be split. Set ``fits_one_task`` if the whole target fits in one task: skew is then not a
    concern, and a single left join finds both.
    """
    columns = exclude_names(target.columns, carry)
    stored = target.selectExpr("*", "true AS _present").alias("stored")
    if fits_one_task and rules.replace_when == NEVER:
        joined = changes.alias("change").join(stored, _join_condition(rules), "left")
        return _images(joined, columns, carry, rules)
    joined = stored.join(changes.alias("change"), _skew_join_condition(rules))
    added_df = _added(target, changes, rules).selectExpr(
        *map(quoted, columns),
        f"IF(_present, '{POSTIMAGE}', '{INSERT}') AS {CHANGE_TYPE}",
    )
    return _images(joined, columns, carry, rules).unionByName(
        added_df, allowMissingColumns=True
    )


def _images(
    joined: DataFrame, columns: Sequence[str], carry: Sequence[str], rules: MergeRules
) -> DataFrame:
    """Build the row images for each change and its matching target row, if any."""
    image_types = f"""
        CASE WHEN _present IS NULL THEN IF({rules.insert_when}, array('{INSERT}'), NULL)
             WHEN {rules.delete_when} THEN array('{DELETE}')
             WHEN {rules.replace_when} THEN array('{PREIMAGE}')
             WHEN {rules.update_when} THEN array('{PREIMAGE}', '{POSTIMAGE}') END"""
    select_exprs = [
        f"""CASE _image WHEN '{INSERT}' THEN change.{quoted(name)}
                        WHEN '{POSTIMAGE}' THEN {rules.new_value(name)}
                        ELSE stored.{quoted(name)} END AS {quoted(name)}"""
        for name in columns
    ]
    return joined.selectExpr("*", f"explode({image_types}) AS _image").selectExpr(
        *select_exprs,
        f"_image AS {CHANGE_TYPE}",
        *(f"stored.{quoted(name)}" for name in carry),
    )


def _added(target: DataFrame, changes: DataFrame, rules: MergeRules) -> DataFrame:
    """Return the changes that insert or replace rows; ``_present`` marks the replacements."""
    target_keys = target.selectExpr(*map(quoted, as_column_names(rules.key))).distinct()
    return (
        changes.alias("change")
        .join(
            target_keys.selectExpr("*", "true AS _present").alias("stored"),
            _join_condition(rules),
            "left",
        )
        .filter(f"IF(_present, {rules.replace_when}, {rules.insert_when})")
        .selectExpr("change.*", "_present")
    )


def _struct_sql(alias: str, columns: Sequence[str]) -> str:
    """Build a SQL struct of ``columns``. Its null fields compare as equal and sort lowest."""
    return f"struct({', '.join(f'{alias}.{quoted(name)}' for name in columns)})"


def _join_condition(rules: MergeRules) -> Column:
    equality_op = "<=>" if rules.nulls_match else "="
    return _build_key_condition(rules, f"stored.{{name}} {equality_op} change.{{name}}")


def _skew_join_condition(rules: MergeRules) -> Column:
    """Build an equivalent null-safe condition to allow skew splitting; see ``joins.lookup_join``."""
    null_guard = ALWAYS if rules.nulls_match else "stored.{name} IS NOT NULL"
    return _build_key_condition(
        rules, f"stored.{{name}} <=> change.{{name}} AND {null_guard}"
    )


def _build_key_condition(rules: MergeRules, template: str) -> Column:
    return expr(
        " AND ".join(
            template.format(name=quoted(column))
            for column in as_column_names(rules.key)
        )
    )
