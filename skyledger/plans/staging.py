"""Staging model that filters raw rows and deduplicates them by location and hour.

A *reading* is the raw row retained for a location and hour. Rows with a missing or implausible temperature,
or dated before the configured start date, are dropped first, so a bad reload never replaces a valid value.
Deduplication then keeps the row from the latest load, breaking ties by the greatest measures in column order.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import DAY
from skyledger.functions.values import nan_to_null
from skyledger.operators.dedupe import keep_greatest_per_instant, plan_range_partitions
from skyledger.plans.tables import FACT, RAW, RAW_NAMES, STAGING
from skyledger.schemas import EXTRA_MEASURES, HOUR_KEY, WEATHER_DATA, WEATHER_EXTRAS
from skyledger.sources.landed import Inputs, read_input
from skyledger.warehouse.sandbox import create_sandbox
from skyledger.warehouse.target import Target

PRECEDENCE = ("ingested_at", *RAW_NAMES)
RULES_PROPERTY = "rules"

# Keeps the greatest row per series and timestamp. All implementations return the same rows, partitioned differently.
Deduplicator = Callable[[DataFrame, str, str, Sequence[str]], DataFrame]


@dataclass(frozen=True)
class StagingRules:
    """Validation rules for raw rows: inclusive temperature bounds in degrees Celsius and the UTC start date."""

    min_temperature: float = -50.0
    max_temperature: float = 50.0
    since: dt.date = dt.date(2015, 1, 1)

    @property
    def plausible(self) -> str:
        """SQL predicate: the temperature is within bounds, which excludes null and NaN."""
        return f"temperature_2m BETWEEN {float(self.min_temperature)}D AND {float(self.max_temperature)}D"

    @property
    def outlier(self) -> str:
        """SQL predicate: the temperature is a number and out of bounds. Never evaluates to null."""
        return f"temperature_2m IS NOT NULL AND NOT isnan(temperature_2m) AND NOT ({self.plausible})"

    @property
    def accepted(self) -> str:
        """SQL predicate: the raw row passes both the temperature and start date checks."""
        return f"{self.plausible} AND date >= TIMESTAMP '{self.since.isoformat()} 00:00:00Z'"


DEFAULT_RULES = StagingRules()


def clean_readings(
    raw: DataFrame,
    *columns: str,
    rules: StagingRules = DEFAULT_RULES,
    choose: Deduplicator = keep_greatest_per_instant,
) -> DataFrame:
    """Filter and deduplicate raw rows to one reading per ``location_id`` and ``date``, with the given ``columns``.

    ``columns`` may be keys of ``RAW_NAMES`` or ``ingested_at``; all are returned by default.
    """
    return _get_latest_records(
        raw.filter(rules.accepted),
        RAW_NAMES,
        columns or (*RAW_NAMES, "ingested_at"),
        choose,
    )


def deduplicate_extras(
    extras: DataFrame, *columns: str, choose: Deduplicator = keep_greatest_per_instant
) -> DataFrame:
    """Deduplicate cloud, wind and pressure rows by location and hour, with the same precedence as readings."""
    dated_rows = extras.filter(F.col("date").isNotNull())
    return _get_latest_records(
        dated_rows,
        {name: name for name in EXTRA_MEASURES},
        columns or EXTRA_MEASURES,
        choose,
    )


def _get_latest_records(
    df: DataFrame,
    raw_names: Mapping[str, str],
    columns: Sequence[str],
    choose: Deduplicator,
) -> DataFrame:
    # Prune the measures after the last requested one to avoid reading and shuffling them. They would only
    # break ties between rows that are identical in every output column.
    measures = list(raw_names)
    tiebreakers = measures[
        : max(
            (measures.index(name) + 1 for name in columns if name in raw_names),
            default=0,
        )
    ]
    measure_exprs = (nan_to_null(raw_names[name]).alias(name) for name in tiebreakers)
    candidates = df.select(*HOUR_KEY, "ingested_at", *measure_exprs)
    deduplicated = choose(
        candidates, "location_id", "date", ["ingested_at", *tiebreakers]
    )
    return deduplicated.select(*HOUR_KEY, *columns)


def load_readings(
    spark: SparkSession,
    inputs: Inputs,
    *columns: str,
    days: tuple[dt.date, dt.date] | None = None,
    choose: Deduplicator = keep_greatest_per_instant,
) -> DataFrame:
    """Apply ``clean_readings`` to the raw table in ``inputs``, optionally within an inclusive range of UTC ``days``.

    A target's fact table already holds cleaned readings, so it is read instead if it has all requested ``columns``.
    """
    if (
        isinstance(inputs, Target)
        and columns
        and set(columns) <= set(FACT.columns)
        and inputs.exists(FACT)
    ):
        return read_input(spark, inputs, FACT, days).select(*HOUR_KEY, *columns)
    raw = read_input(spark, inputs, WEATHER_DATA, days)
    return clean_readings(raw, *columns, rules=get_staging_rules(inputs), choose=choose)


def load_extras(spark: SparkSession, inputs: Inputs, *columns: str) -> DataFrame:
    """Read the cloud, wind and pressure table from ``inputs`` and apply ``deduplicate_extras``."""
    return deduplicate_extras(read_input(spark, inputs, WEATHER_EXTRAS), *columns)


def publish_staging(target: Target, rules: StagingRules = DEFAULT_RULES) -> None:
    """Publish the readings as the view ``stg_weather_data`` over the target's raw table.

    A persistent view must be defined in SQL, so this reimplements ``clean_readings`` from the same constants. The
    query plan matches ``keep_greatest_by_month`` and is chosen and sized for the raw table at publish time.
    """
    measures_sql = ", ".join(
        f"nanvl({raw_name}, NULL) AS {name}" for name, raw_name in RAW_NAMES.items()
    )
    order_by = ", ".join(f"{name} DESC NULLS LAST" for name in PRECEDENCE)
    num_partitions, is_skewed = plan_range_partitions(
        target.read(RAW).filter(rules.accepted), HOUR_KEY
    )
    num_partitions_arg = f"{num_partitions}, " if num_partitions else ""
    repartition_hint = (
        f"/*+ REPARTITION_BY_RANGE({num_partitions_arg}utc_month, location_id, date) */"
    )
    pre_dedupe_hint, post_dedupe_hint = (
        ("", repartition_hint) if is_skewed else (repartition_hint, "")
    )
    target.publish_view(
        STAGING,
        f"""
        WITH accepted AS (
            SELECT {pre_dedupe_hint} location_id, date, ingested_at, {measures_sql},
                trunc(date_from_unix_date(int(floor(unix_micros(date) / {DAY}))), 'month') AS utc_month
            FROM {{database}}.{RAW.name}
            WHERE {rules.accepted}
        ), ranked AS (
            SELECT *, row_number() OVER (PARTITION BY location_id, date, utc_month ORDER BY {order_by}) AS place
            FROM accepted
        ), winners AS (
            SELECT {post_dedupe_hint} * FROM ranked WHERE place = 1
        )
        SELECT {", ".join(STAGING.columns)} FROM winners
        """,
        {RULES_PROPERTY: json.dumps(dataclasses.asdict(rules), default=str)},
    )


def get_staging_rules(inputs: Inputs) -> StagingRules:
    """Return the rules a target's staging view was published with, or the defaults if there is no such view."""
    if not (isinstance(inputs, Target) and inputs.exists(STAGING)):
        return DEFAULT_RULES
    fields = json.loads(inputs.get_property(STAGING, RULES_PROPERTY))
    return StagingRules(**fields | {"since": dt.date.fromisoformat(fields["since"])})


def staged_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging view over the raw table in ``data_dir`` and return its rows."""
    target = create_sandbox(spark, data_dir, mount=(RAW,))
    publish_staging(target)
    return target.read(STAGING)
