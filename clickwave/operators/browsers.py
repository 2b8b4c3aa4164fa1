"""Browser families from ordered user-agent rules.

Rules are rows ``(priority, browser, pattern)``; the lowest priority whose
regular expression matches anywhere in the agent names the family. The rule
table is configuration kept by hand, so it is read once and compiled into
JVM-side CASE expressions, with no join and no Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwave.operators.weblog import UNKNOWN_BROWSER

# Rules compiled into one CASE; further ones go into the next, tried when it finds nothing.
RULES_PER_CASE = 100


def load_rules(rules: DataFrame) -> list[tuple[str, str]]:
    """(browser, pattern) pairs in priority order."""
    rows = rules.select("priority", "browser", "pattern").orderBy("priority").collect()
    return [(r["browser"], r["pattern"]) for r in rows if r["pattern"] is not None]


def browser_of(agent: Column | str, rules: Sequence[tuple[str, str]], default: str = UNKNOWN_BROWSER) -> Column:
    """Family of the first rule whose pattern matches the agent, else ``default``."""
    agent = F.col(agent) if isinstance(agent, str) else agent
    cases = []
    for first in range(0, len(rules), RULES_PER_CASE):
        case = F
        for browser, pattern in rules[first : first + RULES_PER_CASE]:
            case = case.when(F.coalesce(agent.rlike(pattern), F.lit(False)), F.lit(browser))
        cases.append(case)
    return F.coalesce(*cases, F.lit(default))
