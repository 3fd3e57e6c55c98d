"""Row validation with human-readable rejection reasons.

A rule set names columns per rule kind.  Every failed rule adds one message,
and the messages of a row are concatenated into ``rejection_reason`` in a fixed
order: all required checks, then numeric, positive and range checks, each in
list order.  A rule on a column that the frame does not have is skipped, so a
struct that was flattened away never fails its own "required" rule.

Everything here is a single projection: no shuffle, whole-stage codegen.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RuleSet:
    required: tuple[str, ...] = ()
    numeric: tuple[str, ...] = ()
    positive: tuple[str, ...] = ()
    ranges: tuple[tuple[str, str, str], ...] = field(default=())  # (column, low, high) as written


def rule_required(c: str) -> Column:
    return F.when(F.col(c).isNull(), F.lit(f"{c} come with null value, "))


def _as_double(c: str) -> Column:
    return F.col(c).try_cast("double")


def rule_numeric(c: str) -> Column:
    return F.when(_as_double(c).isNull(), F.lit(f"{c} must be numeric, "))


def rule_positive(c: str) -> Column:
    return F.when(_as_double(c) <= 0, F.lit(f"{c} must be positive, "))


def rule_between(c: str, lo: str, hi: str) -> Column:
    v = _as_double(c)
    return F.when(
        (v < F.lit(float(lo))) | (v > F.lit(float(hi))), F.lit(f"{c} must be between {lo} and {hi}, ")
    )


def rule_messages(columns: list[str], rules: RuleSet) -> list[Column]:
    present = set(columns)
    out = [rule_required(c) for c in rules.required if c in present]
    out += [rule_numeric(c) for c in rules.numeric if c in present]
    out += [rule_positive(c) for c in rules.positive if c in present]
    out += [rule_between(c, lo, hi) for c, lo, hi in rules.ranges if c in present]
    return out


def reason_column(messages: list[Column]) -> Column:
    """Concatenate the failed messages; NULL when every rule passed."""
    if not messages:
        return F.lit(None).cast("string")
    return F.nullif(F.concat_ws("", *messages), F.lit(""))


def reason_codes(reason: Column) -> Column:
    """Split a concatenated reason back into its messages, without the trailing ', '."""
    parts = F.split(F.regexp_replace(reason, r", $", ""), ", ")
    return F.when(reason.isNotNull(), parts)


# SQL-text forms of the same rules.  A whole validation step then becomes one
# ``selectExpr`` call: identical plan, far fewer round trips to build it.

def _lit(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def rule_messages_sql(exprs: dict[str, str], rules: RuleSet) -> list[str]:
    """Failed-rule messages as SQL; ``exprs`` maps each available column to its SQL expression."""
    out = [f"CASE WHEN ({exprs[c]}) IS NULL THEN {_lit(f'{c} come with null value, ')} END"
           for c in rules.required if c in exprs]
    out += [f"CASE WHEN try_cast(({exprs[c]}) AS DOUBLE) IS NULL THEN {_lit(f'{c} must be numeric, ')} END"
            for c in rules.numeric if c in exprs]
    out += [f"CASE WHEN try_cast(({exprs[c]}) AS DOUBLE) <= 0 THEN {_lit(f'{c} must be positive, ')} END"
            for c in rules.positive if c in exprs]
    out += [
        f"CASE WHEN try_cast(({exprs[c]}) AS DOUBLE) < {float(lo)!r} OR try_cast(({exprs[c]}) AS DOUBLE) > "
        f"{float(hi)!r} THEN {_lit(f'{c} must be between {lo} and {hi}, ')} END"
        for c, lo, hi in rules.ranges if c in exprs
    ]
    return out


def reason_sql(messages: list[str]) -> str:
    if not messages:
        return "CAST(NULL AS STRING)"
    return "nullif(concat_ws('', " + ", ".join(messages) + "), '')"
