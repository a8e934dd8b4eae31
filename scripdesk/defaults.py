"""Default business parameters for jobs."""

from datetime import datetime

# Jobs never read the system clock, so runs are reproducible. The CLI passes the current time instead.
AS_OF = datetime(2025, 2, 27, 12, 0, 0)

# Payment method code recorded during reconciliation (bank transfer).
METHOD_CODE = 35

# Subject line of the phone system's call report emails.
REPORT_SUBJECT = "Call reports are ready"

# Name of the payments sheet in a payment workbook, if the sender named it.
PAYMENT_SHEET = "Payments"
