"""Business constants shared by the jobs.

These are the codes used by the policy-commission data model.  Jobs accept
them as parameters; the values below are the defaults.
"""

import datetime as _dt

# Event type codes of transactions and staged lines.
SALE = "SC-DK-001-001"
PAYMENT = "SC-DK-001-002"
SUMMARY = "SC-DK-001-001-SUMMARY"
MOVEMENT = "SC-DK-002-004"

# A row whose remove_date equals this date is live.
LIVE_UNTIL = _dt.date(2200, 1, 1)
# Open end of an active version.
OPEN_END = _dt.datetime(2200, 1, 1, 0, 0, 0)
# Last payment date used when a policy has no earlier payment.
NO_EARLIER_PAYMENT = _dt.date(2000, 1, 1)
# Successor positions start on or after this date.
SUCCESSOR_CUTOVER = _dt.date(2023, 1, 1)

# Offset flags written by the period close.
FLAG_DECREASE = "DECR"
FLAG_CANCELLATION = "CANC"
CANCEL_ACTION = "AFGA"

# Movement codes: departures and relocations.
DEPARTURE_CODES = ("TA", "TA-")
RELOCATION_CODES = ("AG+", "AG-")

# Default unit of currency amounts.
DEFAULT_CURRENCY = "DKK"

# Natural key of a staged or fact transaction line.
LINE_KEY = ("order_no", "line", "subline", "event_type")

# Default redemption rule: (column, value) pairs; a value of None or the
# "changed" marker disables the pair.
REDEMPTION_RULE = (("action_code", "OMTG"),)
RULE_SKIP_VALUE = "ÆNDR"

# Summary order number suffixes.
REDEMPTION_SUFFIX = "-Omtegning Summary"
STANDARD_SUFFIX = "-SUM"

# Processing statuses.
STATUS_PENDING = 0
STATUS_FAILED = 1
STATUS_DONE = 3

# Months in the first policy year.
FIRST_YEAR_MONTHS = 12
