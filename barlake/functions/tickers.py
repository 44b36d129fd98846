"""Ticker normalization and mappings for the feed's interval and market codes."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import btrim, length, lit, nullif, upper, when

from barlake.schemas import DAILY, MINUTE

MARKET_INDEX = "IDXALL"
TRIM_CHARACTERS = " \t\r\n"

# Feed codes for the two intervals, and the market and board used for indexes and shares.
MINUTE_CODE, DAILY_CODE = 1, 24
INDEX_ROUTE = {"market": "index", "board": "SNDX"}
SHARE_ROUTE = {"market": "shares", "board": "TQBR"}


def normalize_ticker(raw_ticker: Column | str) -> Column:
    """Trim and uppercase a user-supplied ticker. Return null if it is blank."""
    return nullif(upper(btrim(raw_ticker, lit(TRIM_CHARACTERS))), lit(""))


def looks_like_ticker(name: Column) -> Column:
    """Check whether a directory name has at least three characters, an uppercase letter and no lowercase letters."""
    return (length(name) >= 3) & name.rlike(r"\p{Lu}") & ~name.rlike(r"\p{Ll}")


def interval_label(code: Column) -> Column:
    """Map a feed interval code to its stored label."""
    return when(code == MINUTE_CODE, MINUTE).otherwise(DAILY)


def instrument_route(
    ticker: Column, index_tickers: Collection[str]
) -> dict[str, Column]:
    """Return the ``market`` and ``board`` under which the feed serves a ticker."""
    is_index = ticker.isin(list(index_tickers))
    return {
        key: when(is_index, INDEX_ROUTE[key]).otherwise(SHARE_ROUTE[key])
        for key in INDEX_ROUTE
    }
