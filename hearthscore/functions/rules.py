"""Rules that derive labels from survey response codes.

Codes are compared numerically, even in string columns. A missing response never matches a rule.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthscore.functions.text import to_number_sql, quoted


class Rule(ABC):
    """A predicate on individual responses. A row matches if any input column satisfies it."""

    @property
    def required(self) -> tuple[str, ...]:
        """The columns required to evaluate the rule."""
        return ()

    def inputs(self, columns: Sequence[str]) -> list[str]:
        """Return the subset of ``columns`` that the rule reads."""
        return [name for name in columns if name in self.required]

    @abstractmethod
    def test_sql(self, value_sql: str) -> str:
        """Return a SQL predicate for one numeric response."""

    def holds(self, columns: Sequence[str]) -> Column:
        """Return whether any input among ``columns`` matches. Never null."""
        return F.expr(" OR ".join(self._tests(columns)) or "false")

    def count(self, columns: Sequence[str]) -> Column:
        """Count the matching inputs among ``columns``. Never null."""
        return F.expr(
            " + ".join(f"int({predicate})" for predicate in self._tests(columns)) or "0"
        )

    def _tests(self, columns: Sequence[str]) -> list[str]:
        numeric_exprs = [to_number_sql(quoted(name)) for name in self.inputs(columns)]
        return [f"coalesce({self.test_sql(expr)}, false)" for expr in numeric_exprs]


@dataclass(frozen=True)
class BelowRule(Rule):
    """Matches when the response in ``column`` is less than ``limit``."""

    column: str
    limit: float

    @property
    def required(self) -> tuple[str, ...]:
        return (self.column,)

    def test_sql(self, value_sql: str) -> str:
        return f"{value_sql} < {self.limit}"


@dataclass(frozen=True)
class OneOfRule(Rule):
    """Matches when the response in ``column`` is exactly one of ``codes``."""

    column: str
    codes: tuple[int, ...]

    @property
    def required(self) -> tuple[str, ...]:
        return (self.column,)

    def test_sql(self, value_sql: str) -> str:
        return f"{value_sql} IN ({', '.join(map(str, self.codes))})"


@dataclass(frozen=True)
class ColumnPrefixRule(Rule):
    """Matches when any column whose name starts with one of ``prefixes`` has a value in ``codes``.

    Values are truncated toward zero first, so 2.7 is code 2. Without ``codes``, any number matches.
    Questionnaires change between years, so a prefix may match zero or more columns.
    """

    prefixes: tuple[str, ...]
    codes: tuple[int, ...] | None = None

    def inputs(self, columns: Sequence[str]) -> list[str]:
        prefixes = tuple(prefix.upper() for prefix in self.prefixes)
        return [name for name in columns if name.upper().startswith(prefixes)]

    def test_sql(self, value_sql: str) -> str:
        if self.codes is None:
            return f"{value_sql} IS NOT NULL"
        return f"try_cast({value_sql} AS INT) IN ({', '.join(map(str, self.codes))})"
