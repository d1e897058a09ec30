"""Job that publishes the dashboard and analyst marts from audited data only."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame

from airstrata.functions.clock import DAY, MICROSECOND, days_in
from airstrata.marts import aggregates, cycles, exceedances, geography, ozone
from airstrata.marts.overview import OVERVIEW_DAYS, STATION_OVERVIEW, station_overview
from airstrata.plans.gold import DailyGold
from airstrata.plans.publishing import audit_and_publish
from airstrata.quality import completeness
from airstrata.quality.gate import Audit, Run
from airstrata.silver.cleaning import READINGS, SERIES, Feed
from airstrata.silver.store import SilverTable
from airstrata.sources.inputs import Inputs
from airstrata.storage.lakehouse import Lakehouse
from airstrata.storage.tables import Table, TableSpec


class AuditedData:
    """The published daily gold table and the silver version it was built from.

    Full-history marts are derived from daily gold or from stored monthly aggregates, so publishing
    reads silver only for recent days and for months that have changed.
    """

    def __init__(
        self, lake: Lakehouse, inputs: Inputs, as_of: datetime, feed: Feed
    ) -> None:
        gold = DailyGold(lake, feed)
        self._lake = lake
        self._days = gold.read()
        self._silver = SilverTable(lake, feed)
        self._version = self._silver.version(gold.silver_version())
        self._snapshots = inputs.station_snapshots
        self._limits = inputs.pollutant_limits
        self._as_of = as_of

    def overview(self) -> DataFrame:
        """Return the dashboard overview of the last 30 days, without reading older silver data."""
        today = self._as_of.date()
        recent = self._hours(days_in(today - OVERVIEW_DAYS * DAY, today + DAY))
        return station_overview(recent, self._snapshots, self._limits, self._as_of)

    def months(self) -> DataFrame:
        """Return monthly aggregates per series."""
        return aggregates.station_months(self._days)

    def exceedances(self) -> DataFrame:
        """Count the days above the daily limit per series and year."""
        return exceedances.yearly_exceedances(
            exceedances.flag_daily_exceedances(self._days, self._limits)
        )

    def seasons(self) -> DataFrame:
        """Compare winter and summer levels per region."""
        return cycles.compare_winter_summer(self._cycle_cells(), self._snapshots)

    def daily_cycle(self) -> DataFrame:
        """Return mean values by local hour."""
        return cycles.daily_cycle(self._cycle_cells())

    def regions(self) -> DataFrame:
        """Return the yearly region rankings."""
        return geography.rank_regions(self._days, self._snapshots)

    def ozone(self) -> DataFrame:
        """Fit a linear regression of ozone on nitrogen dioxide for each station."""
        moments = self._monthly_sums(
            ozone.PAIR_MOMENTS, lambda df: ozone.monthly_moments(ozone.hourly_pairs(df))
        )
        return ozone.station_fits(moments)

    def completeness(self) -> DataFrame:
        """Compare observed and expected hours from the start of the year to the end of today."""
        today = (self._as_of - MICROSECOND).date()
        return completeness.monthly_completeness(
            self._days, date(today.year, 1, 1), today + DAY
        )

    def _hours(self, days: Sequence[date]) -> DataFrame:
        return self._silver.read(days, self._version)

    def _cycle_cells(self) -> DataFrame:
        return self._monthly_sums(cycles.CYCLE_CELLS, cycles.cycle_cells)

    def _monthly_sums(
        self, spec: TableSpec, agg_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Read a monthly aggregate table after recomputing the months that changed in silver."""
        table = Table(self._lake, spec)
        source = self._silver.spec.name
        stored = table.version()
        last_version = (
            stored.notes["silver_version"]
            if stored.notes.get("source") == source
            else 0
        )
        months = {
            day.replace(day=1) for day in self._version.changed_since(last_version)
        }
        if months or not last_version:
            days = [
                day
                for day in self._version.partitions()
                if day.replace(day=1) in months
            ]
            notes = {"source": source, "silver_version": self._version.number}
            table.overwrite(
                agg_fn(self._hours(days)), months if last_version else None, **notes
            )
        return table.read()


@dataclass(frozen=True)
class AnalystMart:
    """A mart's table spec, its key, and the function that computes its rows."""

    spec: TableSpec
    key: Sequence[str]
    rows: Callable[[AuditedData], DataFrame]


MARTS = {
    mart.spec.name: mart
    for mart in (
        AnalystMart(STATION_OVERVIEW, SERIES, AuditedData.overview),
        AnalystMart(
            aggregates.STATION_MONTHS, [*SERIES, "month_start"], AuditedData.months
        ),
        AnalystMart(
            exceedances.YEARLY_EXCEEDANCES,
            [*SERIES, "year_utc"],
            AuditedData.exceedances,
        ),
        AnalystMart(cycles.SEASONALITY, ["region", "pollutant"], AuditedData.seasons),
        AnalystMart(
            cycles.DAILY_CYCLE,
            ["pollutant", "day_type", "local_hour"],
            AuditedData.daily_cycle,
        ),
        AnalystMart(
            geography.REGION_RANKS,
            ["pollutant", "year_utc", "region"],
            AuditedData.regions,
        ),
        AnalystMart(ozone.OZONE_FITS, ["location_id"], AuditedData.ozone),
        AnalystMart(
            completeness.COMPLETENESS,
            [*SERIES, "month_start"],
            AuditedData.completeness,
        ),
    )
}


def publish_analyst_marts(
    lake: Lakehouse,
    inputs: Inputs,
    run: Run,
    feed: Feed = READINGS,
    names: Iterable[str] = MARTS,
) -> dict[str, Audit]:
    """Write, audit and publish each named mart. A failed audit blocks only that mart."""
    audited = AuditedData(lake, inputs, run.as_of, feed)
    return {
        mart.spec.name: audit_and_publish(
            lake, mart.spec, mart.key, mart.rows(audited), run
        )
        for mart in map(MARTS.get, names)
    }
