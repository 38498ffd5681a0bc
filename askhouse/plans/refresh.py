"""End-to-end refresh of the bronze, silver and gold layers."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from askhouse.functions.dates import utc_now
from askhouse.plans.bronze import run_bronze
from askhouse.plans.gold import run_gold
from askhouse.plans.profiles import FULL, Profile
from askhouse.plans.report import RowCount
from askhouse.plans.silver import run_silver
from askhouse.sources import Source
from askhouse.storage.layer import Lake

_log = logging.getLogger(__name__)


def refresh(
    source: Source,
    lake: Lake,
    profile: Profile = FULL,
    load_time: datetime | None = None,
    retries: int = 1,
    years: Sequence[int] | None = None,
) -> list[RowCount]:
    """Load bronze, silver and gold in order, each from the previous step's stored output.

    A failed layer is retried; once retries are exhausted, downstream layers do not run. Every step
    is idempotent, so an interrupted refresh can be recovered by rerunning it.

    If given, ``years`` overrides the profile's years for bronze and limits silver to those years.
    """
    load_time = load_time or utc_now()
    if years is not None:
        profile = replace(profile, years=tuple(years))
    jobs = {
        "bronze": lambda: run_bronze(source, lake.bronze, profile),
        "silver": lambda: run_silver(
            lake.bronze, lake.silver, profile, load_time, years
        ),
        "gold": lambda: run_gold(lake.silver, lake.gold, profile, load_time),
    }
    return [
        count
        for layer, job in jobs.items()
        for count in _run_with_retries(layer, job, retries)
    ]


def _run_with_retries(
    layer: str, job: Callable[[], list[RowCount]], retries: int
) -> list[RowCount]:
    for _ in range(retries):
        try:
            return job()
        except Exception:
            _log.warning("The %s load failed and is tried again", layer, exc_info=True)
    return job()
