"""Triage levels, teacher label spellings and the three-level rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from triagekit.functions.text import col_of, strip_text

# The triage levels in report order.
LEVELS = ("normal", "atenção", "urgente")
NORMAL_LEVEL = "normal"
URGENT_LEVEL = "urgente"

# The teacher's binary classes.
URGENT = "urgent"
NON_URGENT = "non-urgent"

# Raw teacher label spellings (after stripping and lower-casing) per class.
URGENT_SPELLINGS = ("label_1", "1", "urgent")
NON_URGENT_SPELLINGS = ("label_0", "0", "non-urgent", "non_urgent", "nonurgent")

DEFAULT_THRESHOLD = 0.70


def check_threshold(threshold: float) -> float:
    """A confidence threshold must lie in (0.5, 1]; anything else is an error."""
    t = float(threshold)
    if not (t > 0.5) or t > 1.0:
        raise ValueError(f"threshold must be above 0.5 and at most 1, got {threshold!r}")
    return t


def normalize_label(raw: str | Column) -> Column:
    """Map a raw teacher label to 'urgent' / 'non-urgent'.

    The label is stripped of outer spaces and lower-cased; unknown labels pass
    through stripped and lower-cased.
    """
    cleaned = F.lower(strip_text(col_of(raw)))
    return (
        F.when(cleaned.isin(*URGENT_SPELLINGS), F.lit(URGENT))
        .when(cleaned.isin(*NON_URGENT_SPELLINGS), F.lit(NON_URGENT))
        .otherwise(cleaned)
    )


def _bad(score: Column) -> Column:
    return score.isNull() | F.isnan(score)


def three_level(urgent: str | Column, nonurgent: str | Column, threshold: float) -> Column:
    """'urgente' if urgent >= t, else 'normal' if non-urgent >= t, else 'atenção'.

    Both scores are compared as given (neither is derived from the other).  A
    null or NaN score gives null, since Spark orders NaN above every number.
    """
    t = check_threshold(threshold)
    u, n = col_of(urgent), col_of(nonurgent)
    return (
        F.when(_bad(u) | _bad(n), F.lit(None).cast("string"))
        .when(u >= F.lit(t), F.lit("urgente"))
        .when(n >= F.lit(t), F.lit("normal"))
        .otherwise(F.lit("atenção"))
    )


def valid_level(level: str | Column) -> Column:
    """True when the level is exactly one of :data:`LEVELS`."""
    return F.coalesce(col_of(level).isin(*LEVELS), F.lit(False))


def level_grid() -> Column:
    """The three levels as an array literal, in report order."""
    return F.array(*[F.lit(x) for x in LEVELS])
