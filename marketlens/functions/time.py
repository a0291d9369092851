"""Report days in Moscow time.

Marketplace reports are stamped with Moscow days (UTC+3, no daylight saving
since 2014) while landings carry UTC instants in ``captured_at``.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from marketlens.session import MOSCOW_OFFSET

DAY_LABEL_FORMAT = "dd.MM.yyyy"


def _session_zone() -> str:
    spark = SparkSession.getActiveSession()
    return spark.conf.get("spark.sql.session.timeZone") if spark else "UTC"


def moscow_wall_time(instant: Column | str, zone: str = MOSCOW_OFFSET) -> Column:
    """Wall-clock time in ``zone`` of a UTC instant, cut to whole seconds, as TIMESTAMP_NTZ."""
    col = F.col(instant) if isinstance(instant, str) else instant
    local = F.date_trunc("second", col).cast("timestamp_ntz")
    return F.convert_timezone(F.lit(_session_zone()), F.lit(zone), local)


def moscow_day(instant: Column | str, days_back: int = 0, zone: str = MOSCOW_OFFSET) -> Column:
    """Moscow calendar day of an instant, optionally shifted back by whole days."""
    day = F.to_date(moscow_wall_time(instant, zone))
    return F.date_sub(day, days_back) if days_back else day


def day_label(day: Column) -> Column:
    """``dd.MM.yyyy`` label used on spreadsheet report names."""
    return F.date_format(day, DAY_LABEL_FORMAT)


def iso_day(day: Column) -> Column:
    return F.date_format(day, "yyyy-MM-dd")


def comparison_periods(run_day: Column, length: int = 1) -> dict[str, Column]:
    """Current period ``[D-n, D]`` and the comparison period ``[D-2n-1, D-n-1]``."""
    return {
        "current_start": F.date_sub(run_day, length),
        "current_end": run_day,
        "past_start": F.date_sub(run_day, 2 * length + 1),
        "past_end": F.date_sub(run_day, length + 1),
    }


def strict_iso_date(text: Column) -> Column:
    """A ``YYYY-MM-DD`` string as a date; anything else gives null."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_date(text, "yyyy-MM-dd"))
