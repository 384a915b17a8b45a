"""Fixed labels and tunable parameters of the ledger jobs."""

from __future__ import annotations

# Payment way that marks an out-of-pocket advance ("tatekae", paid by a person
# on behalf of the business and owed back to them).
ADVANCE_WAY = "立替"

# Ledger side whose amounts are negative; every other non-NULL side is positive.
EXPENSE_SESSION = "Expenditure"

# Headroom in yen that book cash must keep before an advance can be repaid.
DEFAULT_RESERVE = 180_000
