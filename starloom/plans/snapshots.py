"""Customer snapshot runs: Type 2 history of each customer's country and segment.

A run at time ``as_of`` compares every customer's state from the lines before ``as_of`` with
the open version in the stored history. Many runs can also be evaluated in one pass: each
line is assigned to the first run that sees it, each customer's best line and override are
accumulated over runs with a window, and equal consecutive states fold into versions.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.rows import ascending_nulls_last, latest_first
from starloom.operators.scd import history_from_states, scd2_apply, ts_literal
from starloom.plans.staging import (
    DEFAULT_SEGMENT,
    UNKNOWN_COUNTRY,
    parse_lines,
    stage_customers,
    stage_customers_from_lines,
)

CHECKED = ["country", "customer_segment"]
HISTORY_COLUMNS = ["customer_id", "country", "customer_segment", "valid_from", "valid_to", "scd_id"]


def run_times(runs: DataFrame) -> list[tuple[int, datetime]]:
    """The (run_id, as_of) schedule in run order. The schedule is a small fixed table."""
    rows = runs.select("run_id", "as_of").orderBy("run_id").collect()
    schedule = [(int(r["run_id"]), r["as_of"]) for r in rows]
    times = [t for _, t in schedule]
    if any(b <= a for a, b in zip(times, times[1:])):
        raise ValueError("snapshot runs must have strictly increasing times in run order")
    return schedule


def run_time(runs: DataFrame, run_id: int) -> datetime:
    """``as_of`` of one run."""
    row = runs.where(F.col("run_id") == run_id).select("as_of").first()
    if row is None:
        raise ValueError(f"no snapshot run {run_id}")
    return row["as_of"]


def snapshot_customers(
    history: DataFrame, raw: DataFrame, overrides: DataFrame, as_of: datetime
) -> DataFrame:
    """One run merged into ``history`` (with the ``_stale_change`` marker of scd2_apply)."""
    source = stage_customers(raw, overrides, as_of)
    return scd2_apply(history.select(*HISTORY_COLUMNS), source, "customer_id", CHECKED, as_of)


def snapshot_from_lines(
    history: DataFrame, lines: DataFrame, overrides: DataFrame, as_of: datetime
) -> DataFrame:
    """:func:`snapshot_customers` over already parsed or staged lines."""
    source = stage_customers_from_lines(lines, overrides, as_of)
    return scd2_apply(history.select(*HISTORY_COLUMNS), source, "customer_id", CHECKED, as_of)


def _bucket(ts: Column, cutoffs: Sequence[datetime], inclusive: bool) -> Column:
    """1-based index of the first cutoff that sees ``ts`` (``ts < cutoff``, or ``<=`` when
    inclusive); NULL when none does. Cutoffs are ascending and few."""
    out = None
    for i, c in enumerate(cutoffs, start=1):
        cond = ts <= ts_literal(c) if inclusive else ts < ts_literal(c)
        out = F.when(cond, F.lit(i)) if out is None else out.when(cond, F.lit(i))
    return out if out is not None else F.lit(None).cast("int")


def customer_states(
    line_events: DataFrame, override_events: DataFrame, cutoffs: Sequence[datetime], dense: bool = False
) -> DataFrame:
    """Each customer's (country, segment) at snapshot cutoffs.

    ``line_events``: customer_id, bucket, invoice_timestamp, country - a line counts from
    cutoff ``bucket`` on. ``override_events``: customer_id, bucket, effective_from,
    customer_segment. Returns customer_id, bucket, at, country, customer_segment for the
    cutoffs where something new became visible (every cutoff from the customer's first one
    when ``dense``).
    """
    line_best = line_events.groupBy("customer_id", "bucket").agg(
        F.min(
            F.struct(
                *[c.alias(f"_o{i}") for i, c in enumerate(latest_first("invoice_timestamp") + ascending_nulls_last("country"))],
                F.col("country"),
            )
        ).alias("_line")
    )
    ovr_best = override_events.groupBy("customer_id", "bucket").agg(
        F.min(
            F.struct(
                *[c.alias(f"_o{i}") for i, c in enumerate(latest_first("effective_from") + ascending_nulls_last("customer_segment"))],
                F.col("customer_segment"),
            )
        ).alias("_ovr")
    )
    events = line_best.join(ovr_best, ["customer_id", "bucket"], "full_outer")
    if dense:
        first = line_best.groupBy("customer_id").agg(F.min("bucket").alias("_first"))
        grid = first.select(
            "customer_id", F.explode(F.sequence(F.col("_first"), F.lit(len(cutoffs)))).alias("bucket")
        )
        events = grid.join(events, ["customer_id", "bucket"], "full_outer")
    upto = Window.partitionBy("customer_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    acc = events.select(
        "customer_id",
        "bucket",
        F.min("_line").over(upto).alias("_line"),
        F.min("_ovr").over(upto).alias("_ovr"),
    ).where(F.col("_line").isNotNull())
    at = F.element_at(F.array(*[ts_literal(c) for c in cutoffs]), F.col("bucket"))
    return acc.select(
        "customer_id",
        "bucket",
        at.alias("at"),
        F.coalesce(F.col("_line.country"), F.lit(UNKNOWN_COUNTRY)).alias("country"),
        F.coalesce(F.col("_ovr.customer_segment"), F.lit(DEFAULT_SEGMENT)).alias("customer_segment"),
    )


def states_at_runs(
    raw: DataFrame, overrides: DataFrame, cutoffs: Sequence[datetime], dense: bool = False
) -> DataFrame:
    """:func:`customer_states` for snapshot runs at ``cutoffs``, reading the feed once."""
    # Filter on the time itself rather than on the bucket: Spark pushes filters below the
    # projection, and a filter on the bucket would repeat the parsing once per cutoff.
    last = ts_literal(cutoffs[-1])
    lines = parse_lines(raw).where(F.col("customer_id").isNotNull() & (F.col("invoice_timestamp") < last))
    line_events = lines.select(
        "customer_id", _bucket(F.col("invoice_timestamp"), cutoffs, False).alias("bucket"),
        "invoice_timestamp", "country",
    )
    ovr = overrides.dropDuplicates().where(F.col("effective_from") <= last)
    override_events = ovr.select(
        "customer_id", _bucket(F.col("effective_from"), cutoffs, True).alias("bucket"),
        "effective_from", "customer_segment",
    )
    return customer_states(line_events, override_events, cutoffs, dense)


def replay_history(raw: DataFrame, overrides: DataFrame, cutoffs: Sequence[datetime]) -> DataFrame:
    """The history that applying a run at every cutoff in order to an empty history gives."""
    states = states_at_runs(raw, overrides, cutoffs)
    return history_from_states(states, "customer_id", CHECKED, "at").select(*HISTORY_COLUMNS)
