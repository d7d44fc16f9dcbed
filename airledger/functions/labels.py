"""Column expressions for looking up, replacing and formatting text labels."""

from collections.abc import Iterable, Mapping
from string import Formatter
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from airledger.functions.numbers import as_column

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Matches a single word, optional spaces and a trailing alias in parentheses.
_ALIASED_NAME = r"(?sU)\A(\w+) *\(.*\)\z"


def look_up(label: Column | str, mapping: Mapping[Any, Any]) -> Column:
    """Return the mapped value for a label, or null if it is unmapped."""
    if not mapping:
        return F.lit(None)
    return F.try_element_at(
        F.create_map(*(F.lit(item) for entry in mapping.items() for item in entry)),
        label,
    )


def relabel(label: Column | str, replacements: Mapping[str, str]) -> Column:
    """Replace a label with its mapped value, leaving unmapped labels unchanged."""
    return F.coalesce(look_up(label, replacements), label)


def group_label(label: Column | str, groups: Mapping[str, Iterable[str]]) -> Column:
    """Map a label to its group name, leaving ungrouped labels unchanged."""
    group_by_member: dict[str, str] = {}
    for group, members in groups.items():
        for member in members:
            if group_by_member.setdefault(member, group) != group:
                raise ValueError(
                    f"{member!r} is a member of both {group_by_member[member]!r} and {group!r}"
                )
    return relabel(label, group_by_member)


def format_label(template: str, **fields: Column) -> Column:
    """Fill a template such as ``"{em}|{sector}"`` from ``fields``, falling back to columns of the same name.

    The result is null if any field is null, so a missing label never becomes the string "null".
    """
    parts = []
    for text, name, _, _ in Formatter().parse(template):
        if text:
            parts.append(F.lit(text))
        if name:
            parts.append(fields.get(name, F.col(name)))
    return F.concat(*parts)


def strip_alias(name: Column | str) -> Column:
    """``C2H6 (ethane)`` becomes ``C2H6``. Names of several words stay as they are."""
    return F.regexp_replace(name, _ALIASED_NAME, "$1")


def normalise_code(code: Column | str) -> Column:
    """Trim spaces and lowercase ASCII letters to help detect misspelt codes."""
    return F.translate(F.trim(code), _UPPER_CASE, _UPPER_CASE.lower())


def safe_folder_name(label: Column | str) -> Column:
    """Return the label if it is a portable directory name, otherwise its MD5 digest."""
    is_safe = F.regexp_like(label, F.lit(r"\A[A-Za-z0-9][\w .-]{0,99}\z"))
    return F.when(is_safe, as_column(label)).otherwise(F.md5(label))


def argmax_label(label: Column | str, amount: Column) -> Column:
    """Return the label with the largest non-null amount in a group, breaking ties by the smallest label."""
    return F.min_by(label, F.when(amount.isNotNull(), F.struct(-amount, label)))
