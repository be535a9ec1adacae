"""Default reporting dates for the built-in queries."""

from datetime import date

# Years covered by the stored ledger. Reports run as of the end of the latest year.
STORED_YEARS = range(2023, 2025)
LATEST_STORED_YEAR = STORED_YEARS[-1]
STORED_AS_OF = date(LATEST_STORED_YEAR, 12, 31)

# Six months after STORED_AS_OF, when the stored ledger has no rows in the trailing three months.
MID_YEAR_AS_OF = date(2025, 6, 30)

# Processing date for a new delivery, which covers the two previous years.
DELIVERY_AS_OF = date(2026, 1, 1)

# Train/test cutoff for the account classifier: records received after this date form the test set.
LAST_TRAINING_DAY = date(2025, 6, 30)
