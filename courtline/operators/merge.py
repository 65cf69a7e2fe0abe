"""Load semantics as pure functions from (current, incoming) to the next state.

Nothing here writes: each function returns the next table and the counts
that describe the change, so the rules can be checked without storage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.operators.ordering import order_struct
from courtline.schema import ORDER_COL, TYPE_OK_COL, TableContract


@dataclass
class Change:
    """The next state of one table and what changed."""

    kept: DataFrame       # current rows that stay
    removed: DataFrame    # current rows that were deleted or replaced
    added: DataFrame      # incoming rows appended

    @property
    def table(self) -> DataFrame:
        return self.kept.unionByName(self.added)


def replace_by_key(current: DataFrame, incoming: DataFrame, key: list[str]) -> Change:
    """Type-1 upsert: incoming keys replace whole rows, other current rows stay.

    Both sides are anti/semi-joined on the key, which shuffles them once by
    key; incoming keys are deduplicated map-side first.
    """
    keys = incoming.select(*key).distinct()
    kept = current.join(keys, key, "left_anti")
    removed = current.join(keys, key, "left_semi")
    return Change(kept, removed, incoming)


def replace_games(current: DataFrame, incoming: DataFrame, scope: DataFrame) -> Change:
    """Delete every current row of a game in ``scope``, then append ``incoming``.

    Every task gets the ids of the games, which are few beside their rows, so
    that the current rows stay where they are.
    """
    scope = F.broadcast(scope)
    kept = current.join(scope, "game_id", "left_anti")
    removed = current.join(scope, "game_id", "left_semi")
    return Change(kept, removed, incoming)


def key_counts(current: DataFrame, incoming: DataFrame, key: list[str]) -> DataFrame:
    """One row: ``updated`` (incoming keys already current) and ``inserted`` (new keys)."""
    inc = incoming.select(*key).distinct().withColumn("_inc", F.lit(True))
    cur = current.select(*key).distinct().withColumn("_cur", F.lit(True))
    j = inc.join(cur, key, "left")
    return j.agg(
        F.count_if(F.col("_cur").isNotNull()).cast("bigint").alias("updated"),
        F.count_if(F.col("_cur").isNull()).cast("bigint").alias("inserted"),
    )


def content_digest(table: DataFrame, name: str) -> DataFrame:
    """One row: ``table_name``, its number of rows, and a digest of them as a multiset.

    Each row has two 64-bit hashes over its values and over which of them are
    null; their sums don't depend on the order of the rows.  Tables with equal
    rows have equal digests, and others differ but for a chance of about 2^-128.
    No row is moved to be compared.
    """
    nulls = [F.col(c).isNull() for c in table.columns]
    hashes = F.xxhash64(*table.columns, *nulls), F.xxhash64(F.lit("second"), *nulls, *reversed(table.columns))
    total = lambda h: F.coalesce(F.sum(h.cast("decimal(20,0)")), F.lit(0)).cast("string")
    return table.agg(F.count("*").alias("rows"), F.concat_ws(" ", *map(total, hashes)).alias("digest")).select(F.lit(name).alias("table_name"), "rows", "digest")


def _null_safe_on(left_cols: list[str], right_cols: list[str]) -> Column:
    cond = F.lit(True)
    for a, b in zip(left_cols, right_cols):
        cond = cond & F.col(a).eqNullSafe(F.col(b))
    return cond


def stable_arena_ids(current: DataFrame, incoming_schedule: DataFrame) -> DataFrame:
    """Arena ids across deliveries: known venues keep ids, new ones follow the maximum.

    ``current`` holds arena_id, arena_name, arena_city, arena_state.  Venues
    are compared exactly with null equal to null.  New venues are numbered in
    order of their first row in the delivery; the numbering window runs over
    the new venues only.  Output adds ``is_new`` and keeps ``_order``.
    """
    from pyspark.sql import Window

    first = incoming_schedule.groupBy(
        F.col("arenaName").alias("n"), F.col("arenaCity").alias("c"), F.col("arenaState").alias("s")
    ).agg(F.min(order_struct(0)).alias(ORDER_COL))
    cur = current.select("arena_id", "arena_name", "arena_city", "arena_state")
    fresh = first.join(cur, _null_safe_on(["n", "c", "s"], ["arena_name", "arena_city", "arena_state"]),
                       "left_anti")
    top = cur.agg(F.max("arena_id")).first()[0]
    top = -1 if top is None else int(top)
    numbered = fresh.select(
        (F.lit(top) + F.row_number().over(Window.orderBy(ORDER_COL))).cast("bigint").alias("arena_id"),
        F.col("n").alias("arena_name"), F.col("c").alias("arena_city"), F.col("s").alias("arena_state"),
        F.lit(True).alias("is_new"), ORDER_COL,
    )
    kept = current.select("arena_id", "arena_name", "arena_city", "arena_state",
                          F.lit(False).alias("is_new"),
                          (F.col(ORDER_COL) if ORDER_COL in current.columns
                           else F.lit(None).cast(numbered.schema[ORDER_COL].dataType)).alias(ORDER_COL))
    return kept.unionByName(numbered)


def contract_violations(table: DataFrame, contract: TableContract) -> DataFrame:
    """Three rows for one built table: primary_key, not_null and type violation counts.

    One pass: rows are grouped by key (with a map-side partial step), each
    group carrying its row count and its not-null and type failures; a
    second, tiny aggregate totals them.  primary_key counts distinct complete
    keys occurring more than once (a key with a null part is a not_null matter).
    """
    key_null = F.lit(False)
    for c in contract.key:
        key_null = key_null | F.col(c).isNull()
    any_null = F.lit(False)
    for c in contract.required:
        any_null = any_null | F.col(c).isNull()
    groups = table.groupBy(*contract.key).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(any_null).alias("nn"),
        F.count_if(~F.coalesce(F.col(TYPE_OK_COL), F.lit(False))).alias("tt"),
        F.max(key_null).alias("kn"),
    )
    totals = groups.agg(
        F.count_if((F.col("n") > 1) & ~F.col("kn")).cast("bigint").alias("primary_key"),
        F.coalesce(F.sum("nn"), F.lit(0)).cast("bigint").alias("not_null"),
        F.coalesce(F.sum("tt"), F.lit(0)).cast("bigint").alias("type"),
    )
    return totals.select(
        F.lit(contract.name).alias("table_name"),
        F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("violations"))
                            for r in ("primary_key", "not_null", "type")])).alias("_r"),
    ).select("table_name", "_r.rule", "_r.violations")
