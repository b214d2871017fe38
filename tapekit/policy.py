"""Business constants of the loan tape, kept as parameters.

Every threshold, label and code list lives in a frozen dataclass so a caller
can change it without touching job code.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class EligibilityPolicy:
    """Rules that decide whether a client's contracts are eligible.

    Days past due above ``dq_days`` up to ``default_days`` are delinquent;
    above ``default_days`` they are defaulted. A client is ineligible when it
    is excluded, or its spv-weighted delinquency ratio exceeds ``dq_limit``, or
    its default ratio exceeds ``default_limit`` (both strict).
    """

    dq_days: float = 30.0
    default_days: float = 150.0
    dq_limit: float = 0.25
    default_limit: float = 0.20
    # Client ids that are never eligible.
    excluded_clients: tuple[str, ...] = ("1040", "2260")
    deceased_status: str = "DECEASED"


@dataclass(frozen=True)
class LedgerRules:
    """Codes and labels the ledger facts filter on (exact text matches)."""

    charge_off_description: str = "Operational Charge-Off"
    excluded_code_name: str = "NA"
    offset_codes: tuple[int, ...] = (520, 522)
    payments_class: str = "Payments"
    balance_not_affected: str = "N"
    always_cash_code: int = 510


@dataclass(frozen=True)
class VolumeLimits:
    """Row limits per load day: a tape day above its limit signals duplicates."""

    tape_day_rows: int = 2_000_000
    preload_day_rows: int = 500_000


# Columns of the daily tape as stored, in table order.
TAPE_COLUMNS: tuple[str, ...] = (
    "as_of_date", "orderid", "soldto", "soldpool", "soldamt", "original", "balance",
    "applied_total", "adjusted_total", "credited_total", "preloads", "cash_applied_total",
    "cashbalance", "applied_inmonth", "adjusted_inmonth", "credited_inmonth",
    "cash_applied_inmonth", "spv", "duration", "contracthostid", "account_name",
    "client_grade", "industry", "channel", "contractstate", "accountstate",
    "backup_payment_client", "salary", "salary_range", "pmttype", "tenure", "pcpddays",
    "status", "contractual_co", "contractual_co_date", "contractual_co_bal",
    "bankrupttype", "termstatus", "termdate", "accountid", "invamt", "empstatus",
    "payfreq", "hiredate", "originationdate", "lastapplydate", "firstduedate",
    "nextduedate", "numpmts", "remainingpayments", "over2500", "eligible", "reason",
    "facilitystatus", "lessfrequentthanmonthly", "modification_flg", "exclusionreason",
    "default_in_month", "returns_in_month", "contractversion", "order_cancelled",
    "order_shipped", "order_unshipped", "gracedays", "order_type", "repurchased_in_month",
)

# The tape columns most reports show: keys, sale fields, exposure and risk inputs.
TAPE_REPORT_COLUMNS: tuple[str, ...] = (
    "as_of_date", "orderid", "contracthostid", "accountid", "account_name", "soldto",
    "soldpool", "soldamt", "original", "balance", "spv", "pcpddays", "empstatus",
    "bankrupttype", "status", "contractversion",
)
