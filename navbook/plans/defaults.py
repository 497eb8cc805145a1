"""Standard run parameters of the registry reports.

These are the periods the scheduled reports are configured with: the
December 2024 month for the monthly reports, a run on 1 January 2025 for
the daily KPI job, one February 2025 week for the exit report and the
contact-list window.
"""

from __future__ import annotations

import datetime as dt

PERIOD_START = dt.date(2024, 12, 1)
PERIOD_END = dt.date(2024, 12, 31)
AS_OF = dt.date(2024, 12, 31)
RUN_DAY = dt.date(2025, 1, 1)
EXIT_WEEK_START = dt.date(2025, 2, 16)
EXIT_WEEK_END = dt.date(2025, 2, 22)
CONTACTS_START = dt.date(2024, 12, 1)
CONTACTS_END = dt.date(2025, 2, 18)
BACKFILL_FIRST = dt.date(2024, 12, 1)
BACKFILL_LAST = dt.date(2024, 12, 31)
HISTORY_FIRST_MONTH = dt.date(2024, 1, 1)
