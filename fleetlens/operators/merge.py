"""Join-based change detection for upserts and snapshot replacements."""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from fleetlens.operators.joins import with_join_hint

IS_UPDATE = "_is_update"
IS_REMOVED = "_is_removed"


def compute_upserts(
    stored: DataFrame,
    batches: Sequence[DataFrame],
    key_cols: Sequence[str],
    insert_only_cols: Collection[str] = (),
    rank_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the full rows inserted or updated by applying ``batches`` to ``stored`` in order.

    Each batch has one row per key and overwrites only the columns it contains, even with null.
    Map columns are merged entry by entry, and ``insert_only_cols`` are never updated. With
    ``rank_cols``, a stored row is replaced only by one that is greater in those columns, compared
    in order. Unchanged rows are omitted, and ``IS_UPDATE`` flags rows whose key already exists.
    """
    key_cols = list(key_cols)
    batches_by_alias = {f"_batch{index}": batch for index, batch in enumerate(batches)}
    merged_exprs = []
    unchanged_conditions = ["_stored IS NOT NULL"]
    for column, dtype in stored.dtypes:
        if column in key_cols:
            continue
        is_map = dtype.startswith("map<")
        value_expr = old_expr = f"_stored.{column}"
        for alias, batch in batches_by_alias.items():
            if column in batch.columns:
                new_expr = (
                    _merge_maps_sql(value_expr, f"{alias}.{column}")
                    if is_map
                    else f"{alias}.{column}"
                )
                value_expr = f"if({alias} IS NULL, {value_expr}, {new_expr})"
        if column in insert_only_cols:
            value_expr = f"if(_stored IS NULL, {value_expr}, {old_expr})"
        merged_exprs.append(f"{value_expr} AS {column}")
        compare_template = "sort_array(map_entries({}))" if is_map else "{}"
        unchanged_conditions.append(
            f"{compare_template.format(old_expr)} <=> {compare_template.format(column)}"
        )
    if rank_cols:
        rank_exprs = (
            ", ".join(prefix + column for column in rank_cols)
            for prefix in ("", "_stored.")
        )
        unchanged_conditions[1:] = ["struct({}) <= struct({})".format(*rank_exprs)]

    packed_batches = (
        _pack_as_struct(batch, key_cols, alias)
        for alias, batch in batches_by_alias.items()
    )
    return (
        reduce(lambda left, right: left.join(right, key_cols, "full"), packed_batches)
        .join(
            _pack_as_struct(with_join_hint(stored), key_cols, "_stored"),
            key_cols,
            "left",
        )
        .selectExpr(*key_cols, *merged_exprs, "_stored")
        .filter(f"NOT ({' AND '.join(unchanged_conditions)})")
        .selectExpr(*stored.columns, f"_stored IS NOT NULL AS {IS_UPDATE}")
    )


def diff_snapshots(
    old: DataFrame, new: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return added, changed and removed rows; ``IS_REMOVED`` flags keys missing from ``new``.

    Columns that exist only in ``old`` are passed through, and are null for new keys.
    """
    key_cols = list(key_cols)
    value_cols = [column for column in new.columns if column not in key_cols]
    old_only_cols = [column for column in old.columns if column not in new.columns]
    change_conditions = [
        "_old IS NULL",
        "_new IS NULL",
        *(f"NOT _old.{c} <=> _new.{c}" for c in value_cols),
    ]
    return (
        _pack_as_struct(old, key_cols, "_old")
        .join(_pack_as_struct(new, key_cols, "_new"), key_cols, "full")
        .filter(" OR ".join(change_conditions))
        .selectExpr(
            *key_cols,
            *(f"_new.{column}" for column in value_cols),
            *(f"_old.{column}" for column in old_only_cols),
            f"_new IS NULL AS {IS_REMOVED}",
        )
    )


def _pack_as_struct(rows: DataFrame, key_cols: list[str], alias: str) -> DataFrame:
    """Pack non-key columns into a struct, so a null struct after an outer join means no match."""
    fields_sql = ", ".join(
        f"`{column}`" for column in rows.columns if column not in key_cols
    )
    return rows.selectExpr(*key_cols, f"struct({fields_sql or 'true'}) AS {alias}")


def _merge_maps_sql(old_expr: str, new_expr: str) -> str:
    merged_expr = f"map_zip_with({old_expr}, {new_expr}, (entry, earlier, later) -> coalesce(later, earlier))"
    return f"coalesce({merged_expr}, {new_expr}, {old_expr})"
