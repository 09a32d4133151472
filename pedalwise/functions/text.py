"""Text normalisation: word capitalisation, category labels, Unicode-aware trimming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from pedalwise.functions._util import col

# Split points: right after any character that is not a letter or digit.
_WORD_START = r"(?<=[^\p{L}\p{N}])"

# Bike-type rules: a lower-cased label containing any of these fragments becomes the label.
ELECTRIC_RULES: tuple[tuple[tuple[str, ...], str], ...] = (
    (("e-bike", "electrique"), "Electrique"),
)


def title_case(c: Column | str) -> Column:
    """Upper-case the first character of every run of letters and digits, lower-case the rest.

    Unlike Spark's ``initcap``, which starts words only after a space, a word starts after any
    non-alphanumeric character: 'vélo-cargo' gives 'Vélo-Cargo'. Other characters stay put.
    """
    pieces = F.split(col(c), _WORD_START)
    return F.array_join(
        F.transform(pieces, lambda p: F.concat(F.upper(F.left(p, F.lit(1))),
                                               F.lower(F.substring(p, 2, 1 << 30)))),
        "")


def standardize_category(c: Column | str,
                         rules: Sequence[tuple[Sequence[str], str]] = ELECTRIC_RULES) -> Column:
    """Map labels whose lower-cased text contains a rule fragment to the rule's label, else title-case.

    Matching is accent-sensitive ('électrique' is not 'electrique'); NULL stays NULL.
    """
    c = col(c)
    lowered = F.lower(c)
    result = None
    for fragments, label in rules:
        cond = None
        for frag in fragments:
            test = lowered.contains(frag)
            cond = test if cond is None else (cond | test)
        result = F.when(cond, F.lit(label)) if result is None else result.when(cond, F.lit(label))
    return title_case(c) if result is None else result.otherwise(title_case(c))


def strip_unicode_space(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (tabs, no-break spaces, ...)."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+\z", "")
