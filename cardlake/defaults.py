"""Default dates for the jobs.

Jobs never read the system clock, so runs are reproducible. Callers pass the business date
as ``as_of``; the CLI defaults it to today's date.
"""

from datetime import date, datetime

BUSINESS_DATE = date(2026, 6, 17)
EXTRACT_DATE = date(2025, 12, 31)
LOAD_TIME = datetime(2026, 6, 17)
