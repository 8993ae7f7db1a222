"""Assemble the long price panel: the bars of every ticker the universe includes.

The included-ticker list is one row per ticker, so it is broadcast after a size check
and the panel is a map-side semi join over the bars; beyond the bound it becomes a
shuffle semi join on ticker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closeline.operators.joins import MAX_BROADCAST_ROWS, checked_side
from closeline.schemas import BAR_COLUMNS


def included_tickers(universe: DataFrame) -> DataFrame:
    """Distinct tickers with at least one line whose include is 'yes', ignoring letter
    case but not spaces. Tickers compare exactly."""
    return universe.where(F.lower(F.col("include")) == "yes").select("ticker").distinct()


def conform_columns(df: DataFrame) -> DataFrame:
    """The canonical bar columns that exist in ``df``, in canonical order."""
    return df.select(*[c for c in BAR_COLUMNS if c in df.columns])


def assemble_panel(
    bars: DataFrame, universe: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Every bar whose ticker the universe includes, each bar once; repeated bars stay.

    If the bars lie in one folder per ticker, the folders of other tickers are not read.
    """
    side, _ = checked_side(included_tickers(universe), max_broadcast_rows)
    # True for every ticker: Spark prunes partitions by a side only if that has a filter.
    return conform_columns(bars.join(side.where("ticker >= ''"), "ticker", "left_semi"))


def missing_tickers(universe: DataFrame, bars: DataFrame) -> DataFrame:
    """Included tickers with no bar at all; the assembly skips them."""
    present = bars.select("ticker").distinct()
    return included_tickers(universe).join(present, "ticker", "left_anti")


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail when ``df`` is empty (reads at most one row)."""
    if df.isEmpty():
        raise RuntimeError(f"{what} is empty")
    return df
