"""Business parameters that control the contents of the reports."""

from __future__ import annotations

import calendar
import json
from dataclasses import asdict, dataclass, field
from datetime import date

# Warehouses whose bins appear in the location report, using the bin system's zero-padded IDs.
BIN_WAREHOUSES = (
    "02",
    "03",
    "05",
    *(f"{number:02d}" for number in range(8, 43)),
    "44",
    "47",
    "48",
    "49",
)
# Customer order types. All other types are liquidations, returns and transfers.
LIVE_ORDER_TYPES = (38, 414, 416, 419)
# The movement type of a pick, and the catalog status of a product that is available for sale.
PICK_TYPE = "301"
LIVE_STATUS = "Live Product"


def shift_months(day: date, months: int) -> date:
    """Shift a date by whole calendar months, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def list_months_between(start_date: date, end_date: date) -> list[date]:
    """Return the first day of each month from the month of `start_date` to that of `end_date`, inclusive."""
    num_months = (
        (end_date.year - start_date.year) * 12 + end_date.month - start_date.month + 1
    )
    return [
        shift_months(start_date.replace(day=1), offset) for offset in range(num_months)
    ]


@dataclass(frozen=True)
class Settings:
    """Parameters for a single reporting run.

    Shipping reports cover `months` months up to the start of `run_date`. Setting `open_ended` also includes all
    later picks, which is required for a streaming query that runs past the day it starts.
    """

    run_date: date = field(default_factory=date.today)
    months: int = 24
    pick_type: str = PICK_TYPE
    order_types: tuple[int, ...] = LIVE_ORDER_TYPES
    warehouse_ids: tuple[str, ...] = BIN_WAREHOUSES
    live_status: str = LIVE_STATUS
    open_ended: bool = False

    def __post_init__(self) -> None:
        if self.months < 0:
            raise ValueError(f"months must not be negative, got {self.months}")

    @property
    def first_date(self) -> date:
        """The first day of the shipping window."""
        return shift_months(self.run_date, -self.months)

    def as_record(self) -> dict:
        """Return the settings after a JSON round trip, for comparison with those saved by an earlier run."""
        return json.loads(json.dumps(asdict(self), default=str))


# Named queries default to a fixed run date so that results are reproducible for the same extracts.
# Jobs and the CLI default to today's date.
PINNED_SETTINGS = Settings(run_date=date(2024, 2, 29))
