"""Rules that flag suspicious transfers without rejecting them.

The rule table configures which rules apply and their parameters. A rule *type* is a function from those parameters
to a condition and a reason, both Spark columns, so all rules are evaluated in one scan. To add a type, pass
``{**BUILT_IN_TYPES, "my_type": my_function}`` to :func:`load_rules`.
"""

import json
import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from decimal import ROUND_FLOOR, Context, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    lit,
    posexplode,
    struct,
    when,
)

from tallyhouse.functions.membership import is_in_sql

logger = logging.getLogger(__name__)

_VIOLATIONS_TYPE = "array<struct<rule_type: string, violation_reason: string, violation_severity: string>>"
_AMOUNT_CEILING = Decimal(10**35)


class JsonNumber(Decimal):
    """An exact JSON number that preserves its original text."""

    def __init__(self, text: str):
        self.text = text


DEFAULT_THRESHOLD = JsonNumber("5000")


class RuleParams:
    """A rule's parameters. A value of the wrong JSON type is treated as missing."""

    def __init__(self, params_json: str = "{}"):
        try:
            values = json.loads(
                params_json, parse_int=JsonNumber, parse_float=JsonNumber
            )
        except ValueError:
            values = None
        if not isinstance(values, dict):
            logger.warning(
                "Rule parameters are not a JSON object, so the defaults apply: %.80s",
                params_json,
            )
            values = {}
        self.values = values

    def number(self, name: str, default: JsonNumber | None = None) -> JsonNumber | None:
        value = self.values.get(name)
        return value if isinstance(value, JsonNumber) else default

    def user_ids(self, name: str) -> list[int]:
        """Return the distinct user ids (64-bit integers) in a list parameter. Strings are ignored."""
        entries = self.values.get(name)
        entries = entries if isinstance(entries, list) else []
        numbers = [entry for entry in entries if isinstance(entry, JsonNumber)]
        if len(numbers) < len(entries):
            logger.warning(
                "Ignoring %d entries of %r that are not numbers",
                len(entries) - len(numbers),
                name,
            )
        return sorted(
            {
                int(number)
                for number in numbers
                if -(2**63) <= number < 2**63 and number == int(number)
            }
        )


RuleType = Callable[[RuleParams], tuple[Column, Column]]


@dataclass(frozen=True)
class Rule:
    rule_type: str
    severity: str
    condition: Column
    reason: Column


def is_amount_above(threshold: Decimal, amount_col: str = "amount") -> Column:
    """Return whether the amount exceeds the threshold. Exact for thresholds of any magnitude and precision."""
    clamped = min(max(Decimal(threshold), -_AMOUNT_CEILING), _AMOUNT_CEILING)
    return expr(
        f"{amount_col} > {clamped.quantize(Decimal('0.01'), ROUND_FLOOR, Context(prec=38))}BD"
    )


def is_listed(party_col: str, user_ids: Collection[int]) -> Column:
    """Return whether the value of ``party_col`` is in ``user_ids``."""
    return expr(is_in_sql(party_col, user_ids))


def amount_threshold(params: RuleParams) -> tuple[Column, Column]:
    """Flag amounts above ``threshold``, regardless of currency."""
    threshold = params.number("threshold", DEFAULT_THRESHOLD)
    reason = concat(
        lit("Amount "),
        col("amount").cast("string"),
        lit(f" exceeds threshold {threshold.text}"),
    )
    return is_amount_above(threshold), reason


def sender_blacklist(params: RuleParams) -> tuple[Column, Column]:
    """Flag senders listed in ``blacklist``."""
    return is_listed("sender_id", params.user_ids("blacklist")), expr(
        "'Sender ' || sender_id || ' is blacklisted'"
    )


BUILT_IN_TYPES: Mapping[str, RuleType] = {
    "amount_threshold": amount_threshold,
    "sender_blacklist": sender_blacklist,
}


def load_rules(
    rules_df: DataFrame,
    types: Mapping[str, RuleType] = BUILT_IN_TYPES,
    *,
    only_active: bool = False,
) -> list[Rule]:
    """Build rules from the rule table, a configuration table with one row per rule type.

    Unknown types are skipped with a warning. The loaders also apply inactive rules; ``only_active`` excludes them.
    """
    rules = []
    for row in _get_latest_rule_rows(
        rules_df.filter("active") if only_active else rules_df
    ).values():
        if row.rule_type in types:
            rules.append(
                Rule(
                    row.rule_type,
                    row.violation_severity,
                    *types[row.rule_type](RuleParams(row.params)),
                )
            )
        else:
            logger.warning(
                "Skipping rule %s of unknown type %r", row.rule_id, row.rule_type
            )
    return rules


def get_rule_params(rules_df: DataFrame, rule_type: str) -> RuleParams:
    """Return the parameters of a rule type, active or not, or empty parameters if it is not in the table."""
    row = _get_latest_rule_rows(rules_df.filter(col("rule_type") == rule_type)).get(
        rule_type
    )
    return RuleParams(row.params) if row else RuleParams()


def violations(rules: Sequence[Rule]) -> Column:
    """Return an array with one element per rule: a violation struct if the row violates it, otherwise null."""
    structs = [
        when(
            rule.condition, struct(lit(rule.rule_type), rule.reason, lit(rule.severity))
        )
        for rule in rules
    ]
    return array(*structs).cast(_VIOLATIONS_TYPE)


def count_violations(rules: Sequence[Rule]) -> Column:
    """Count the rules that each row violates."""
    return sum((when(rule.condition, 1).otherwise(0) for rule in rules), lit(0))


def apply_rules(transactions_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per transaction and violated rule, with ``rule_no``, ``rule_type``, reason and severity."""
    flagged_df = transactions_df.filter(count_violations(rules) > 0)
    exploded_df = flagged_df.select(
        "*", posexplode(violations(rules)).alias("rule_no", "violation")
    )
    return (
        exploded_df.filter("violation IS NOT NULL")
        .select("*", "violation.*")
        .drop("violation")
    )


def _get_latest_rule_rows(rules_df: DataFrame) -> dict:
    """Map each rule type to its row, keeping the highest ``rule_id`` if a type is duplicated."""
    rows = rules_df.select(
        "rule_id", "rule_type", "params", "violation_severity"
    ).collect()
    return {row.rule_type: row for row in sorted(rows)}
