"""Row rules applied when a built table is loaded.

A row with a null in a NOT NULL column is quarantined as 'not_null'; a row
whose non-null source value did not convert, as 'type'.  Of the rest, the
first row per primary key in feed order is loaded and later rows are
quarantined as 'duplicate_key'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.operators.repeated import split_repeated
from courtline.schema import FACT_PLAY_BY_PLAY, ORDER_COL, TYPE_OK_COL, TableContract

REASON = "reason"  # why a row is left out


def any_null(cols: list[str]) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | F.col(c).isNull()
    return out


def rule_reason(contract: TableContract) -> Column:
    """'not_null', 'type' or null for a row of a built table."""
    return (
        F.when(any_null(contract.required), F.lit("not_null"))
        .when(~F.coalesce(F.col(TYPE_OK_COL), F.lit(False)), F.lit("type"))
    )


def passing_rows(built: DataFrame, contract: TableContract) -> DataFrame:
    return built.where(rule_reason(contract).isNull())


def _parts(rows: DataFrame, contract: TableContract) -> tuple[DataFrame, DataFrame | None]:
    """The rows to search for repeated keys, and those of the long play-by-play whose key is unique."""
    return split_repeated(rows, list(contract.key)) if contract is FACT_PLAY_BY_PLAY else (rows, None)


def first_wins(built: DataFrame, contract: TableContract) -> DataFrame:
    """The rows a first-wins load keeps, with the hidden columns.

    Two steps: the winning position per key is found from narrow
    (key, position) rows by an aggregate with a map-side partial step, so a
    key with millions of copies never lands whole in one task and only narrow
    rows are sorted; the winners are then picked from the full rows by a join
    on the position, which is unique per row and therefore free of key skew.
    """
    rows, unique = _parts(passing_rows(built, contract), contract)
    won = (rows.groupBy(*contract.key).agg(F.min(ORDER_COL).alias(ORDER_COL))
           .select(ORDER_COL))
    cols = [*contract.column_names, ORDER_COL, TYPE_OK_COL]
    kept = rows.join(won, ORDER_COL).select(*cols)
    return kept if unique is None else kept.unionByName(unique.select(*cols))


def quarantine(built: DataFrame, contract: TableContract, winners: DataFrame) -> DataFrame:
    """Rows a first-wins load leaves out, with their reason.

    Duplicates are found by an anti join on the row position, which is unique
    per row, so the join is free of key skew however many copies a key has.
    """
    reason = rule_reason(contract)
    broken = built.where(reason.isNotNull()).withColumn("reason", reason)
    dupes = (
        passing_rows(built, contract)
        .join(winners.select(ORDER_COL), ORDER_COL, "left_anti")
        .withColumn("reason", F.lit("duplicate_key"))
    )
    cols = _quarantine_columns(contract)
    return broken.select(*cols).unionByName(dupes.select(*cols))


def judged(built: DataFrame, contract: TableContract) -> DataFrame:
    """Every built row with the ``reason`` it is left out for; null for a row that is loaded.

    As in ``first_wins``, the winning positions come from narrow rows and are
    joined by position, so that no key gathers its copies in one task.
    """
    rows, unique = _parts(built.withColumn(REASON, rule_reason(contract)), contract)
    won = rows.where(F.col(REASON).isNull()).groupBy(*contract.key).agg(F.min(ORDER_COL).alias(ORDER_COL))
    told = rows.join(won.select(ORDER_COL, F.lit(True).alias("_won")), ORDER_COL, "left")
    reason = F.coalesce(REASON, F.when(F.col("_won").isNull(), F.lit("duplicate_key")))
    cols = [*contract.column_names, ORDER_COL, TYPE_OK_COL]
    out = told.select(*cols, reason.alias(REASON))
    return out if unique is None else out.unionByName(unique.select(*cols, REASON))


def left_out(rows: DataFrame, contract: TableContract) -> DataFrame:
    """The judged rows with a reason, in the quarantine's columns."""
    return rows.where(F.col(REASON).isNotNull()).select(*_quarantine_columns(contract))


def _quarantine_columns(contract: TableContract) -> list:
    return [F.lit(contract.name).alias("table_name"), REASON,
            F.to_json(F.struct(*contract.column_names), {"ignoreNullFields": "false"}).alias("row_json"),
            F.col(ORDER_COL).alias("source_position")]


def public(df: DataFrame, contract: TableContract) -> DataFrame:
    """The contract's columns only, hidden columns dropped."""
    return df.select(*contract.column_names)
