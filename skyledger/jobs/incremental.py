"""Update the fact and monthly tables incrementally.

An update processes the raw rows ingested since the table's watermark. Updates are idempotent, so an interrupted
one can simply be rerun. The library's load jobs keep the watermark valid. After appending rows with an
older ``ingested_at`` by other means, pass ``since``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import day_start, utc_midnight, month_start, utc_day
from skyledger.jobs.migration import fill_extra_fields
from skyledger.operators.dedupe import keep_greatest_by_month
from skyledger.operators.joins import join_lookup
from skyledger.operators.reuse import materialised
from skyledger.plans import models
from skyledger.plans.models import (
    CODE_FINGERPRINT_PROPERTY,
    MONTHLY_INPUTS,
    build_code_dimension,
    join_code_descriptions,
    summarise_months,
)
from skyledger.plans.progress import compute_watermark, get_watermark, set_watermark
from skyledger.plans.staging import clean_readings, get_staging_rules
from skyledger.plans.tables import (
    CODE_DIMENSION,
    EXTRAS,
    FACT,
    MONTH_KEY,
    MONTHLY,
    RAW,
    STAGED_MEASURES,
)
from skyledger.schemas import CODE_LOOKUP, HOUR_KEY, Table
from skyledger.warehouse.changes import upsert
from skyledger.warehouse.layout import RowDistribution
from skyledger.warehouse.sandbox import create_sandbox
from skyledger.warehouse.target import Target

FIRST_BUILD_UNTIL = utc_midnight(dt.date(2025, 4, 1))


def update_models(target: Target, since: dt.datetime | None = None) -> None:
    """Update the models incrementally. The result matches a full rebuild, but cost scales with the changed periods."""
    build_code_dimension(target)
    merge_fact(target, since)
    refresh_monthly(target, since)


def merge_fact(
    target: Target, since: dt.datetime | None = None, until: dt.datetime | None = None
) -> None:
    """Merge the raw and extras rows ingested since the last merge, and before ``until``, into the fact table.

    The first call builds the table. Later calls mark rows ``'inserted'`` or ``'updated'`` in the column
    ``change``, which stays null for readings unchanged since the last full build. Changes to the code
    dimension are also applied to existing rows.
    """
    rules = get_staging_rules(target)
    table = models.resolve_fact_table(target)
    fingerprint = models.compute_code_fingerprint(target)

    def build_facts(raw: DataFrame) -> DataFrame:
        readings = clean_readings(
            raw, *STAGED_MEASURES, rules=rules, choose=keep_greatest_by_month
        )
        if table != FACT:
            readings = models.with_extras(
                readings,
                target.read(EXTRAS, target.periods_of(EXTRAS, raw)),
                raw.count(),
            )
        return join_code_descriptions(readings, target.read(CODE_DIMENSION))

    def update(is_new: Column) -> None:
        # The new rows were ingested after all others, so deduplicating them alone gives the latest record per key.
        new_rows = target.read(RAW).filter(is_new).filter(rules.accepted)
        target.add_columns(FACT, {"change": "string"})
        upsert(target, FACT, build_facts(new_rows), HOUR_KEY, _with_change_type)
        if table != FACT:
            fill_extra_fields(
                target,
                FACT,
                target.read(EXTRAS).filter(is_new).join(new_rows, HOUR_KEY, "anti"),
            )

    if get_watermark(target, FACT):
        if not set(table.columns) <= set(target.table(FACT.name).columns):
            set_watermark(target, FACT, None)
        elif target.get_property(FACT, CODE_FINGERPRINT_PROPERTY) != fingerprint:
            _refresh_descriptions(target)
    _build_or_update(
        target,
        table,
        build_facts,
        update,
        since,
        until,
        models.get_fact_grouping(target),
    )
    target.set_property(FACT, CODE_FINGERPRINT_PROPERTY, fingerprint)


def refresh_monthly(
    target: Target, since: dt.datetime | None = None, until: dt.datetime | None = None
) -> None:
    """Recompute the months affected by the raw rows ingested since the last refresh and before ``until``.

    The first call builds the table. Later calls set the column ``refreshed`` on the months they replace.
    """
    rules = get_staging_rules(target)

    def aggregate_monthly(raw: DataFrame) -> DataFrame:
        return summarise_months(clean_readings(raw, *MONTHLY_INPUTS, rules=rules))

    def update(is_new: Column) -> None:
        target.add_columns(MONTHLY, {"refreshed": "boolean"})
        with affected_months(
            target.read(RAW).filter(is_new).filter(rules.accepted)
        ) as months:
            recomputed = aggregate_monthly(read_months(target, RAW, months)).withColumn(
                "refreshed", F.lit(True)
            )
            upsert(target, MONTHLY, recomputed, MONTH_KEY)

    _build_or_update(target, MONTHLY, aggregate_monthly, update, since, until)


def affected_months(df: DataFrame) -> AbstractContextManager[DataFrame]:
    """Return a context manager yielding the distinct ``location_id`` and ``date_month`` pairs in hourly data.

    The result is materialised so that joins use its actual size. The optimizer would otherwise estimate it to be
    as large as the input.
    """
    return materialised(
        df.select("location_id", month_start("date").alias("date_month")).distinct(),
        "months",
    )


def read_months(target: Target, table: Table, months: DataFrame) -> DataFrame:
    """Read the rows of an hourly table for the given ``affected_months``. Other periods are not scanned."""
    first_day = utc_day("date_month")
    days = months.select(
        "location_id",
        F.explode(F.sequence(first_day, F.last_day(first_day))).alias("day"),
    )
    periods = target.periods_of(table, days.withColumn("date", day_start("day")))
    stored = target.read(table, periods).withColumn("date_month", month_start("date"))
    return join_lookup(stored, months.select(*MONTH_KEY), MONTH_KEY, "semi").drop(
        "date_month"
    )


def _build_or_update(
    target: Target,
    table: Table,
    build: Callable[[DataFrame], DataFrame],
    update: Callable[[Column], None],
    since: dt.datetime | None,
    until: dt.datetime | None,
    distribution: RowDistribution = RowDistribution.NONE,
) -> None:
    """Build ``table`` from the raw table if it has no watermark, or call ``update`` with a filter for new rows."""
    is_new = F.lit(True)
    watermark = get_watermark(target, table)
    if watermark:
        if until and until < watermark:
            raise ValueError(
                f"{table.name} already holds rows ingested until {watermark}"
            )
        is_new &= F.col("ingested_at") >= min(since or watermark, watermark)
    until = until or compute_watermark(
        models.read_ingestion_times(target, table).filter(is_new)
    )
    if until:
        is_new &= F.col("ingested_at") < until
    if not watermark:
        target.replace(
            table, build(target.read(RAW).filter(is_new)), grouping=distribution
        )
    elif until:
        update(is_new)
    set_watermark(target, table, until or watermark)


def _refresh_descriptions(target: Target) -> None:
    """Rewrite the periods of the fact table that contain a stale code or description."""
    codes = target.read(CODE_DIMENSION)
    code_attributes = F.struct(*CODE_DIMENSION.columns)

    def rejoin_codes(facts: DataFrame) -> DataFrame:
        return join_code_descriptions(
            facts.withColumn("former", code_attributes).drop(*CODE_DIMENSION.columns),
            codes,
        )

    target.set_property(FACT, CODE_FINGERPRINT_PROPERTY, "")
    if periods := target.periods_of(
        FACT, rejoin_codes(target.read(FACT)).filter(F.col("former") != code_attributes)
    ):
        target.replace_periods(FACT, periods, rejoin_codes(target.read(FACT, periods)))


def _with_change_type(stored: Column, arrived: Column) -> Column:
    old_values, new_values = (
        F.struct(*(row[name] for name in STAGED_MEASURES)) for row in (stored, arrived)
    )
    change_type = F.when(stored.isNull(), "inserted").when(
        ~old_values.eqNullSafe(new_values), "updated"
    )
    return arrived.withField("change", F.coalesce(stored["change"], change_type))


def fact_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    first_build_until: dt.datetime = FIRST_BUILD_UNTIL,
) -> DataFrame:
    """Build a sandbox's fact table as of ``first_build_until``, merge the later rows, and return it."""
    target = create_sandbox(spark, data_dir, mount=(RAW, CODE_LOOKUP))
    build_code_dimension(target)
    merge_fact(target, until=first_build_until)
    merge_fact(target)
    target.add_columns(FACT, {"change": "string"})
    return target.read(FACT).fillna({"change": "unchanged"})


def monthly_mart_refresh(
    spark: SparkSession,
    data_dir: str,
    first_build_until: dt.datetime = FIRST_BUILD_UNTIL,
) -> DataFrame:
    """Build a sandbox's monthly table as of ``first_build_until``, refresh it, and return it."""
    target = create_sandbox(spark, data_dir, mount=(RAW,))
    refresh_monthly(target, until=first_build_until)
    refresh_monthly(target)
    target.add_columns(MONTHLY, {"refreshed": "boolean"})
    return target.read(MONTHLY).drop("hours").fillna({"refreshed": False})
