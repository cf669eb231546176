"""Resource monitors: credit quotas that notify or suspend warehouses at set thresholds."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.cost.attribution import filter_warehouse_charges
from tallyward.functions.columns import case_when
from tallyward.functions.numbers import CREDITS_TYPE, credit_sum, percent
from tallyward.functions.times import Period, timestamp_lit, interval_lit
from tallyward.operators.joins import lookup
from tallyward.operators.ranking import first_per_key

NOTIFY = "NOTIFY"
SUSPEND = "SUSPEND"
SUSPEND_IMMEDIATE = "SUSPEND_IMMEDIATE"

_CYCLE_DAYS = {"daily": 1, "weekly": 7}
_MAX_CYCLE_LENGTH = timedelta(days=31)


@dataclass(frozen=True)
class ResourceMonitor:
    """A credit quota per account and cycle, with actions triggered at percentage thresholds.

    An account-wide monitor covers all warehouses; other monitors cover the charges that reference them.
    Cycles are daily, weekly or monthly from `anchor`. The default anchor is both a Monday and the first of a month.
    """

    name: str
    quota: int
    frequency: str
    triggers: Mapping[int, str]
    account_wide: bool = False
    anchor: datetime = datetime(2001, 1, 1)

    def __post_init__(self):
        if self.frequency not in ("monthly", *_CYCLE_DAYS):
            raise ValueError(f"unknown frequency {self.frequency!r}")

    def cycle_start(self, timestamp: Column) -> Column:
        """Return the start date of the cycle containing `timestamp`."""
        anchor_date = F.lit(self.anchor.date())
        day = F.to_date(timestamp - self._time_of_day())
        if self.frequency in _CYCLE_DAYS:
            return F.date_sub(
                day, F.pmod(F.datediff(day, anchor_date), _CYCLE_DAYS[self.frequency])
            )
        months = self._months_until(day)
        return F.add_months(
            anchor_date, months - (F.add_months(anchor_date, months) > day).cast("int")
        )

    def cycle_end(self, start_date: Column) -> Column:
        """Return the exclusive end timestamp of the cycle beginning on `start_date`."""
        if self.frequency in _CYCLE_DAYS:
            next_start = F.date_add(start_date, _CYCLE_DAYS[self.frequency])
        else:
            next_start = F.add_months(
                F.lit(self.anchor.date()), self._months_until(start_date) + 1
            )
        return next_start.cast("timestamp_ntz") + self._time_of_day()

    def fires_at(self, action: str) -> Decimal | None:
        """Return the lowest credit usage that triggers `action`, or None if it has no trigger."""
        limits = (
            Decimal(self.quota) * pct / 100
            for pct, trigger in self.triggers.items()
            if trigger == action
        )
        return min(limits, default=None)

    def thresholds(self) -> Column:
        """Return the triggers as an array of `(threshold_pct, trigger_action, threshold_credits)` structs."""
        return F.array(
            *(
                F.struct(
                    F.lit(pct).alias("threshold_pct"),
                    F.lit(action).alias("trigger_action"),
                    F.lit(Decimal(self.quota) * pct / 100)
                    .cast(CREDITS_TYPE)
                    .alias("threshold_credits"),
                )
                for pct, action in self.triggers.items()
            )
        )

    def _time_of_day(self) -> Column:
        return interval_lit(
            self.anchor - datetime.combine(self.anchor.date(), datetime.min.time())
        )

    def _months_until(self, day: Column) -> Column:
        return (F.year(day) - self.anchor.year) * 12 + F.month(day) - self.anchor.month


# Default monitors: credit quota, cycle frequency, and actions by percentage of quota used.
MONITORS = (
    ResourceMonitor(
        "ANALYTICS", 500, "monthly", {75: NOTIFY, 100: SUSPEND, 115: SUSPEND_IMMEDIATE}
    ),
    ResourceMonitor("DEV_TEAM", 200, "monthly", {80: NOTIFY, 100: SUSPEND_IMMEDIATE}),
    ResourceMonitor(
        "ACCOUNT",
        5000,
        "monthly",
        {70: NOTIFY, 90: NOTIFY, 100: SUSPEND, 110: SUSPEND_IMMEDIATE},
        account_wide=True,
    ),
    ResourceMonitor("ETL_WEEKLY", 150, "weekly", {80: NOTIFY, 100: SUSPEND}),
)

CYCLE_KEY = ("account_name", "monitor_name", "cycle_start")


def assign_charges_to_monitors(
    charges: DataFrame, monitors: Sequence[ResourceMonitor] = MONITORS
) -> DataFrame:
    """Return one row per warehouse charge and applicable monitor, with that monitor's cycle start."""
    applicable_names = [
        F.lit(monitor.name) for monitor in monitors if monitor.account_wide
    ]
    assignable_names = [
        monitor.name for monitor in monitors if not monitor.account_wide
    ]
    applicable_names.append(
        F.when(
            F.col("resource_monitor").isin(assignable_names), F.col("resource_monitor")
        )
    )
    cycle = case_when(
        "monitor_name",
        {
            monitor.name: monitor.cycle_start(F.col("start_time"))
            for monitor in monitors
        },
    )
    return (
        filter_warehouse_charges(charges)
        .withColumn("monitor_name", F.explode(F.array(*applicable_names)))
        .where(F.isnotnull("monitor_name"))
        .withColumn("cycle_start", cycle)
    )


def find_reached_thresholds(
    totals: DataFrame,
    credits_column: str,
    monitors: Sequence[ResourceMonitor] = MONITORS,
) -> DataFrame:
    """Explode monitor totals into one row per threshold that `credits_column` meets or exceeds."""
    thresholds = case_when(
        "monitor_name", {monitor.name: monitor.thresholds() for monitor in monitors}
    )
    reached = totals.select("*", F.inline(thresholds)).where(
        F.col(credits_column) >= F.col("threshold_credits")
    )
    return reached.drop("threshold_credits")


def find_fired_triggers(
    charges: DataFrame, monitors: Sequence[ResourceMonitor] = MONITORS
) -> DataFrame:
    """Find when each threshold was first reached in each cycle.

    Charges are pre-aggregated by hour, so a window partition has at most one row per hour of the cycle,
    even for the largest account.
    """
    by_hour = assign_charges_to_monitors(charges, monitors).groupBy(
        *CYCLE_KEY, "start_time"
    )
    running_total = F.sum(F.sum("credits_used")).over(
        Window.partitionBy(*CYCLE_KEY).orderBy("start_time")
    )
    return (
        find_reached_thresholds(
            by_hour.agg(running_total.cast(CREDITS_TYPE).alias("usage")),
            "usage",
            monitors,
        )
        .groupBy(*CYCLE_KEY, "threshold_pct", "trigger_action")
        .agg(
            F.min("start_time").alias("fired_at"),
            F.min_by("usage", "start_time").alias("credits_at_fire"),
        )
    )


def compute_current_usage(
    charges: DataFrame, now: datetime, monitors: Sequence[ResourceMonitor] = MONITORS
) -> DataFrame:
    """Return the quota, used credits and remaining credits of each monitor with charges in its current cycle."""
    time = F.col("start_time")
    current_cycle = case_when(
        "monitor_name",
        {monitor.name: monitor.cycle_start(timestamp_lit(now)) for monitor in monitors},
    )
    quota = case_when(
        "monitor_name", {monitor.name: monitor.quota for monitor in monitors}
    )
    return (
        assign_charges_to_monitors(
            charges.where(
                (time >= timestamp_lit(now - _MAX_CYCLE_LENGTH))
                & (time < timestamp_lit(now))
            ),
            monitors,
        )
        .where(F.col("cycle_start") == current_cycle)
        .groupBy(*CYCLE_KEY)
        .agg(
            quota.alias("credit_quota"),
            credit_sum("credits_used").alias("used_credits"),
        )
        .withColumn(
            "remaining_credits", F.greatest(quota - F.col("used_credits"), F.lit(0))
        )
        .withColumn("used_pct", percent("used_credits", quota, 1))
    )


def compute_warehouse_states(
    charges: DataFrame, now: datetime, monitors: Sequence[ResourceMonitor] = MONITORS
) -> DataFrame:
    """Return each warehouse's quota state at `now`. Either its own monitor or the account's can suspend it.

    A warehouse's monitor is taken from its latest charge. Usage for a monitor missing from `monitors` is
    summed by calendar month and never triggers a suspension; the same applies to an account without a monitor.
    """
    account_monitors = [monitor for monitor in monitors if monitor.account_wide]
    if len(account_monitors) > 1:
        raise ValueError("an account has at most one account-wide monitor")
    warehouse_monitors = [monitor for monitor in monitors if not monitor.account_wide]
    account_monitor = F.lit(account_monitors[0].name if account_monitors else None)
    warehouse_monitor = F.col("monitor_name")
    charges = filter_warehouse_charges(charges).where(
        F.col("start_time") < timestamp_lit(now)
    )
    charges = charges.withColumnRenamed("resource_monitor", "monitor_name")

    def with_usage(
        df: DataFrame,
        keys: list[str],
        monitor_name: Column,
        candidates: list[ResourceMonitor],
        column: str,
    ) -> DataFrame:
        time = F.col("start_time")
        current_month = Period.month_to_date(now.date())
        is_current = {
            monitor.name: monitor.cycle_start(time)
            == monitor.cycle_start(timestamp_lit(now))
            for monitor in candidates
        }
        recent_charges = charges.where(time >= timestamp_lit(now - _MAX_CYCLE_LENGTH))
        cycle_charges = recent_charges.where(
            case_when(monitor_name, is_current).otherwise(current_month.has_time(time))
        )
        totals = cycle_charges.groupBy(*keys).agg(
            credit_sum("credits_used").alias(column)
        )
        return lookup(df, totals, keys).withColumn(
            column, F.when(F.isnotnull(keys[-1]), F.zeroifnull(column))
        )

    def has_fired(action: str) -> Column:
        account_limit = case_when(
            account_monitor,
            {monitor.name: monitor.fires_at(action) for monitor in account_monitors},
        )
        warehouse_limit = case_when(
            warehouse_monitor,
            {monitor.name: monitor.fires_at(action) for monitor in warehouse_monitors},
        )
        return (F.col("account_credits") >= account_limit) | (
            F.col("monitor_credits") >= warehouse_limit
        )

    state = F.when(has_fired(SUSPEND_IMMEDIATE), SUSPEND_IMMEDIATE).when(
        has_fired(SUSPEND), SUSPEND
    )
    warehouse_key = ["account_name", "warehouse_name"]
    return (
        first_per_key(
            charges.dropna(subset=warehouse_key),
            warehouse_key,
            [F.desc("start_time"), F.desc("usage_id")],
        )
        .select(*warehouse_key, "monitor_name")
        .transform(
            with_usage,
            ["account_name"],
            account_monitor,
            account_monitors,
            "account_credits",
        )
        .transform(
            with_usage,
            ["account_name", "monitor_name"],
            warehouse_monitor,
            warehouse_monitors,
            "monitor_credits",
        )
        .withColumn("quota_state", state.otherwise("RUNNING"))
    )
