"""The programme's reporting calendar and the defaults of its runs."""

from __future__ import annotations

import datetime as dt

# Reporting period of the programme: the first and last day with data.
PERIOD_START = dt.date(2023, 10, 1)
PERIOD_END = dt.date(2026, 8, 31)

# Reports are dated at the end of the reporting period unless a run says otherwise.
REPORT_DATE = PERIOD_END

# Label for a lookup that does not match.
UNKNOWN = "Unknown"
