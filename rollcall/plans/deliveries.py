"""Taking in batches that come more than once, and storing changes, without rewriting a table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators.changes import Change, Deleted
from rollcall.schema import Tables
from rollcall.sources.tables import tables_at
from rollcall.sources.updates import continued, history, turn, update_rows, write_update


def store_once(
    spark: SparkSession, into: str, source: str, table: str, key: str, rows: DataFrame,
    work: Callable[[Tables, DataFrame], dict[str, DataFrame]],
) -> DataFrame:
    """Adds to the snapshot ``into`` what ``work`` makes of ``rows``, each of them once.

    Rows of ``source`` whose ``key`` an earlier delivery stored in ``table`` are passed over. ``work``
    gets the current tables and the other rows, and returns what to add by table or report. Rows
    of ``table`` and the reports have the key. A refusal that is already reported isn't repeated.
    Returns the stored rows of this delivery, whichever delivery stored them.
    """
    with turn:
        past = history(spark, into)
        stored = update_rows(spark, past, table, source)
        new = rows if stored is None else rows.join(stored.select(key), key, "left_anti")
        added = work(tables_at(spark, past), new)
        for name, found in added.items():
            reported = update_rows(spark, past, name, source) if "reason" in found.columns else None
            if reported is not None:
                added[name] = found.join(reported.select(key, "reason"), [key, "reason"], "left_anti")
        now = update_rows(spark, write_update(spark, into, past, source, added), table, source)
    if now is None:
        return added[table].limit(0)
    now = now.select(added[table].columns)
    return now if stored is None else now.join(rows.select(key).distinct(), key, "left_semi")


def stored_rows(spark: SparkSession, location: str, source: str, table: str) -> DataFrame | None:
    """All rows that deliveries from ``source`` added to a table or report, with the numbers of their updates."""
    return update_rows(spark, history(spark, location), table, source)


def store_change(
    spark: SparkSession, location: str, output: str | None, source: str, change: Callable[[Tables], Change | Deleted], **reports: str
) -> tuple[str, Change | Deleted]:
    """Works out a change of the snapshot at ``location`` and stores it; returns where, and the change.

    It goes to ``output``, a new snapshot that continues the old one, or the old one itself if that is
    what ``output`` names. Only the difference is written. ``reports`` names attributes of the change
    that are stored too, such as rejected_edits="rejects".
    """
    output = output or continued(spark, location, source.replace("_", "-"))
    if output.rstrip("/") != location.rstrip("/"):
        continued(spark, location, source, output)
    with turn:
        past = history(spark, output)
        made = change(tables_at(spark, past))
        told = {name: getattr(made, attribute) for name, attribute in reports.items()}
        write_update(spark, output, past, source, {**made.added, **told}, made.removed)
    return output, made
