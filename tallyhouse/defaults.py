"""Default business parameters, which callers can override. No job reads the system clock."""

from datetime import date

# Month-end date of the period being closed.
AS_OF = date(2024, 12, 31)

# Cutoff for each run of the monthly store: an exclusive UTC upper bound, or "all" to include every row.
STORE_CUT_OFFS = ("2025-01-10", "2025-02-10", "all")

# The two month-ends, a year apart, at which published figures are validated, and the customer to spot-check.
VALIDATION_START = date(2023, 9, 30)
VALIDATION_END = date(2024, 9, 30)
VALIDATION_CUSTOMER = "09100457"

# CAD-to-USD exchange rate for the incoming-volume reports.
VOLUME_RATE = 0.75

# Flat exchange rate for the per-currency reports: multiply to convert balances to USD, divide to convert to CAD.
FLAT_RATE = 1.25

# Number of products on offer, the denominator of product penetration in the per-currency reports.
PRODUCT_TOTAL = 10
