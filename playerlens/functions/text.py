"""Text checks on identifiers and event names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playerlens.schema import RANKED_END, RANKED_START, UNRANKED_END, UNRANKED_START


def numeric_id(col: str = "account_id") -> Column:
    """True for a non-empty id made only of digits and dots; null ids are not numeric."""
    return F.coalesce(F.col(col).rlike(r"^[0-9.]+\z"), F.lit(False))


def match_mode(name: Column | str = "event_name") -> Column:
    """'ranked' or 'unranked' for match start and end events, else null."""
    c = F.col(name) if isinstance(name, str) else name
    return (F.when(c.isin(RANKED_START, RANKED_END), F.lit("ranked"))
            .when(c.isin(UNRANKED_START, UNRANKED_END), F.lit("unranked")))
