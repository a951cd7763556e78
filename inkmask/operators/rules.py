"""Validate user-defined pattern rules before they are used in a job."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from inkmask.functions.dialect import InvalidPattern
from inkmask.functions.engines import to_python_pattern
from inkmask.functions.patterns import Rule

logger = logging.getLogger(__name__)

# Rules are embedded in the query plan, and each one adds a scan of every text.
MAX_RULES = 10_000


class ValidatedRule(NamedTuple):
    """A rule, its status (``ok``, ``incomplete``, ``invalid`` or ``matches_empty``) and its error message if invalid."""

    rule: Rule
    status: str
    fault: str | None = None


def validate_rule(rule: Rule) -> ValidatedRule:
    """Validate a rule against the regex dialect only. A rule with status ``ok`` runs on any regex engine."""
    if rule.label is None or rule.pattern is None:
        return ValidatedRule(rule, "incomplete")
    try:
        return ValidatedRule(
            rule,
            "matches_empty" if to_python_pattern(rule.pattern).fullmatch("") else "ok",
        )
    except InvalidPattern as error:
        return ValidatedRule(rule, "invalid", str(error))


def validate_rules(rules_df: DataFrame) -> list[ValidatedRule]:
    """Validate each (rule_id, label, pattern) row and log a warning for each rule that fails."""
    rows = rules_df.select("label", "pattern", "rule_id").limit(MAX_RULES + 1).collect()
    if len(rows) > MAX_RULES:
        raise ValueError(
            f"More than {MAX_RULES} pattern rules; literal terms belong in the lexicon."
        )
    results = [
        validate_rule(Rule(*row)) for row in sorted(rows, key=lambda row: row.rule_id)
    ]
    for rule, status, error in results:
        if status != "ok":
            logger.warning(
                "Rule %s (%s) is not used: %s",
                rule.rule_id,
                rule.label,
                error or status,
            )
    return results


def usable_rules(rules_df: DataFrame) -> list[Rule]:
    """Return the rules that pass :func:`validate_rules`."""
    return [result.rule for result in validate_rules(rules_df) if result.status == "ok"]
