"""The eight validation rules that a sale must pass to be loaded into the star schema."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class ValidationRule(NamedTuple):
    reason: str
    broken_when: str


# The business rules in order of priority, with the reasons stored in the reject table.
# A predicate that evaluates to null is not a violation, so a rule must reject nulls explicitly.
VALIDATION_RULES = (
    ValidationRule("Invalid purchase hour", "purchase_hour < 0 OR purchase_hour > 23"),
    ValidationRule(
        "Invalid discount percentage", "(discount_pct BETWEEN 0 AND 100) IS NOT TRUE"
    ),
    ValidationRule("Invalid quantity", "quantity <= 0"),
    ValidationRule("Invalid original price", "original_price <= 0"),
    ValidationRule("Invalid final price", "final_price <= 0"),
    ValidationRule(
        "Purchase amount mismatch",
        "(abs(purchase_amount - final_price * quantity) <= 0.01) IS NOT TRUE",
    ),
    ValidationRule("Invalid weekend flag", "(is_weekend IN (0, 1)) IS NOT TRUE"),
    ValidationRule(
        "Invalid black friday flag", "(is_black_friday IN (0, 1)) IS NOT TRUE"
    ),
)


def rejection_reason() -> Column:
    """Return the reason for the first rule the sale violates, or null if the sale is valid."""
    branches = " ".join(
        f"WHEN {rule.broken_when} THEN '{rule.reason}'" for rule in VALIDATION_RULES
    )
    return F.expr(f"CASE {branches} END")


def is_valid() -> Column:
    return rejection_reason().isNull()


def violated_rules() -> Column:
    """Return the comma-separated numbers of all rules the sale violates, such as ``3,6``."""
    rule_exprs = (
        f"IF({rule.broken_when}, '{rule_no}', NULL)"
        for rule_no, rule in enumerate(VALIDATION_RULES, 1)
    )
    return F.expr(f"concat_ws(',', {', '.join(rule_exprs)})")
