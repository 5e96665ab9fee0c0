"""Text rules: board ids, missing-value tokens and resolution labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that the extract reader treats as missing, matched exactly on
# the whole value (these are the pandas CSV reader's default NA tokens).
MISSING_VALUE_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# First run of characters that are not white space, Unicode white space and
# the four ASCII separators 0x1C-0x1F included.
_FIRST_TOKEN = r"(?U)([^\s\x{1C}-\x{1F}]+)"


def first_token(text: Column) -> Column:
    """First white-space-delimited token; NULL for NULL, empty or all-blank text."""
    return F.nullif(F.regexp_extract(text, _FIRST_TOKEN, 1), F.lit(""))


def board_id(community_board: Column) -> Column:
    """Board id of a community board text: ``'07 HARBOR'`` gives ``'07'``."""
    return first_token(community_board)


def missing_to_null(text: Column, tokens: list[str] | None = None) -> Column:
    """NULL when the whole value equals one of the missing-value tokens."""
    tokens = MISSING_VALUE_TOKENS if tokens is None else tokens
    return F.when(~text.isin(tokens) | text.isNull(), text)


# Ordered outcome rules for resolution texts.  A rule matches when any of its
# phrases occurs in the lower-cased text; the first matching rule wins.
RESOLUTION_RULES: list[tuple[str, list[str]]] = [
    ("ENFORCEMENT_ACTION", [
        "issued a summons",
        "summons was issued",
        "police issued a summons",
        "made an arrest",
        "police made an arrest",
    ]),
    ("REFERRED_TO_OTHER_AGENCY", [
        "referred to the department of homeless services",
        "referred to dhs",
        "does not fall under the police department's jurisdiction",
        "does not fall under the jurisdiction",
        "not under the jurisdiction",
    ]),
    ("UNABLE_TO_COMPLETE_INVESTIGATION", [
        "unable to gain entry",
        "insufficient contact information",
        "cannot be processed at this time",
        "can not be processed at this time",
    ]),
    ("PENDING_INCOMPLETE", [
        "has been received and assigned",
        "additional information will be available later",
        "complaint has been received",
    ]),
    ("ADMINISTRATIVE_INFORMATIONAL", [
        "a report was prepared",
        "police department reviewed your complaint",
        "provided additional information",
    ]),
    ("CONDITION_RESOLVED_NO_ENFORCEMENT", [
        "condition was corrected",
        "took action to fix the condition",
        "those responsible for the condition were gone",
        "requested a tow truck",
        "another specific tow is required",
    ]),
    ("POLICE_RESPONSE_NO_ACTION", [
        "police action was not necessary",
        "tow request was not necessary",
    ]),
    ("NO_VIOLATION_FOUND", [
        "observed no criminal violation",
        "no evidence of a criminal violation",
        "no evidence of the violation",
        "observed no encampment",
        "no encampment was found",
    ]),
]
DEFAULT_RESOLUTION_LABEL = "NO_VIOLATION_FOUND"
RESOLUTION_LABELS = [label for label, _ in RESOLUTION_RULES]


def classify_lowered(
    lowered: Column,
    rules: list[tuple[str, list[str]]] | None = None,
    default: str = DEFAULT_RESOLUTION_LABEL,
) -> Column:
    """Label an already lower-cased resolution text; NULL text gives NULL.

    Lower-case the text once in an earlier projection: every phrase test
    reads it, and a CASE branch does not share work with the others.
    """
    rules = RESOLUTION_RULES if rules is None else rules
    expr = None
    for label, phrases in rules:
        cond = None
        for phrase in phrases:
            hit = lowered.contains(phrase)
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(lowered.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(default)))


def classify_resolution(
    text: Column,
    rules: list[tuple[str, list[str]]] | None = None,
    default: str = DEFAULT_RESOLUTION_LABEL,
) -> Column:
    """Label a resolution text by ordered substring rules; NULL text gives NULL.

    The text is lower-cased (Unicode) and otherwise unchanged; the first rule
    with a phrase occurring anywhere in it wins, and no match gives ``default``.
    """
    return classify_lowered(F.lower(text), rules, default)
