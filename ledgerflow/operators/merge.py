"""Deduplication and upserts by key, within a batch and between a batch and a table.

Duplicates are removed by aggregation, so each task reduces a key to one row before the shuffle,
regardless of how often that key occurs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.joins import lookup_join


def deduplicate_by_key(
    df: DataFrame, key: str, order_by: Sequence[str], from_last: Sequence[str] = ()
) -> DataFrame:
    """Return the first row per key by ``order_by``, taking ``from_last`` columns from the last row.

    The ``order_by`` columns are excluded from the result.
    """
    sort_key = F.struct(*order_by)
    from_first = [
        name for name in df.columns if name not in {key, *order_by, *from_last}
    ]
    agg_exprs = {}
    if from_first:
        agg_exprs["_first"] = F.min_by(F.struct(*from_first), sort_key)
    if from_last:
        agg_exprs["_last"] = F.max_by(F.struct(*from_last), sort_key)
    aggregated_df = df.groupBy(key).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return aggregated_df.select(key, *(f"{name}.*" for name in agg_exprs))


def select_new_rows(
    batch_df: DataFrame, existing_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the first row by ``order_by`` for each key in ``batch_df`` but not in ``existing_df``.

    Overlapping batches mostly contain existing keys, so those are dropped before deduplication.
    """
    # Catalyst would repeat an anti-join for each branch of a union and re-sort the existing keys.
    flagged_df = lookup_join(
        batch_df, existing_df.select(key, F.lit(True).alias("_known")), [key], "left"
    )
    return deduplicate_by_key(
        flagged_df.filter(F.isnull("_known")).drop("_known"), key, order_by
    )


def upsert(
    existing_df: DataFrame,
    changes_df: DataFrame,
    key: str,
    update_columns: Sequence[str],
) -> DataFrame:
    """Insert the new keys from ``changes_df`` and overwrite ``update_columns`` for existing keys.

    Both inputs must have one row per key. Other columns of an existing key keep their values,
    including nulls. The added ``action`` column is ``inserted``, ``updated`` or ``unchanged``.
    """
    value_columns = [name for name in existing_df.columns if name != key]
    old_df = existing_df.select(key, F.struct(*value_columns).alias("old"))
    new_df = changes_df.select(key, F.struct(*value_columns).alias("new"))
    prefer_old = F.coalesce("old", "new")
    prefer_new = F.coalesce("new", "old")
    old_state = F.struct(*(f"old.{name}" for name in update_columns))
    new_state = F.struct(*(f"new.{name}" for name in update_columns))
    action = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new") | old_state.eqNullSafe(new_state), "unchanged")
        .otherwise("updated")
    )
    return old_df.join(new_df, key, "full").select(
        key,
        *(
            (prefer_new if name in update_columns else prefer_old)[name].alias(name)
            for name in value_columns
        ),
        action.alias("action"),
    )
