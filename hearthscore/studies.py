"""Study definitions: module joins, labelling rules and model features."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column

from hearthscore.functions.rules import BelowRule, ColumnPrefixRule, OneOfRule, Rule

CASE_ID = "CASEID"
BIRTH_INDEX = "MIDX"

# Alternative key column names used by some modules.
KEY_ALIASES = {"IDX94": BIRTH_INDEX}

# The expected primary key of each of the four modules.
MODULE_KEYS = {
    "births": (CASE_ID, BIRTH_INDEX),
    "birth_extra": (CASE_ID, BIRTH_INDEX),
    "respondents": (CASE_ID,),
    "violence": (CASE_ID,),
}

# Maps the survey's published file names, without year and extension, to module names.
MODULE_FILES = {
    "REC41": "births",
    "REC94": "birth_extra",
    "RE516171": "respondents",
    "REC84DV": "violence",
}

# Normalized placeholder keys for unidentified respondents: blank and all zeros.
PLACEHOLDER_KEYS = ("", "00000000000")


@dataclass(frozen=True)
class JoinSpec:
    """A join from a study's base module to another module."""

    name: str
    module: str
    on: tuple[str, ...]
    how: str


@dataclass(frozen=True)
class Study:
    """The configuration of one prediction task.

    The master table has ``keys``, ``label`` and ``features`` in that order. The label is 1 if any
    of ``rules`` matches. Scoring requests arrive on ``route`` with ``request_fields``, and
    ``answer`` names the response field for the predicted class. ``placeholder_keys`` may become hot
    keys in the base module at any time, so streams salt them from the start.
    """

    name: str
    base: str
    links: tuple[JoinSpec, ...]
    keys: tuple[str, ...]
    label: str
    rules: tuple[Rule, ...]
    features: tuple[str, ...]
    route: str
    request_fields: tuple[str, ...]
    answer: str
    placeholder_keys: tuple[str, ...] = PLACEHOLDER_KEYS

    @property
    def modules(self) -> tuple[str, ...]:
        return (self.base, *(join.module for join in self.links))

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.keys, self.label, *self.features)

    def label_inputs(self, columns: Sequence[str]) -> list[str]:
        """Return the subset of ``columns`` used to derive the label."""
        return [name for rule in self.rules for name in rule.inputs(columns)]

    def flags(self, columns: Sequence[str]) -> Column:
        """Return a non-null boolean column that is true if any rule matches on ``columns``."""
        return reduce(or_, (rule.holds(columns) for rule in self.rules))


# Fewer than four prenatal visits.
FEW_VISITS = BelowRule("M14", 4)
# Place-of-delivery codes that are not a health facility.
OUTSIDE_FACILITY = OneOfRule("M15", (11, 12, 96))
# Column prefixes of the two partner violence question groups, and the codes that report it.
REPORTED_VIOLENCE = ColumnPrefixRule(("D101", "D105"), (1, 2))

PREGNANCY = Study(
    name="RIESGO_EMBARAZO",
    base="births",
    links=(
        JoinSpec("births_extra", "birth_extra", (CASE_ID, BIRTH_INDEX), "left"),
        JoinSpec("births_respondents", "respondents", (CASE_ID,), "left"),
    ),
    keys=(CASE_ID, BIRTH_INDEX),
    label="TARGET_RIESGO",
    rules=(FEW_VISITS, OUTSIDE_FACILITY),
    features=("V012", "V501", "V714", "V701", "M13", "M14", "M15", "V190"),
    route="embarazo",
    request_fields=("M14", "V501", "V714", "V701", "M13"),
    answer="riesgo",
)

VIOLENCE = Study(
    name="VIOLENCIA_FAMILIAR",
    base="violence",
    links=(JoinSpec("violence_respondents", "respondents", (CASE_ID,), "inner"),),
    keys=(CASE_ID,),
    label="TARGET_VIOLENCIA",
    rules=(REPORTED_VIOLENCE,),
    features=("V501", "V701", "V714", "V743A", "D113", "V025", "V190"),
    route="violencia",
    request_fields=("V501", "V701", "V714", "V743A", "D113"),
    answer="violencia",
)

STUDIES = (PREGNANCY, VIOLENCE)
