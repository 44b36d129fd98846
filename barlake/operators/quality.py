"""Data quality checks for raw files, cleaned bars and incoming rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    greatest,
    lead,
    least,
    length,
    lit,
    struct,
    when,
)

from barlake.functions.paths import parse_series_path
from barlake.functions.prices import finite_or_null
from barlake.functions.times import bar_date, parse_timestamp, strip_fractional_seconds
from barlake.operators import cleaning
from barlake.operators.accounts import MAX_ANALYSIS_NAME_LENGTH, MAX_USERNAME_LENGTH
from barlake.operators.indicators import with_previous_close
from barlake.operators.ordering import with_global_row_number
from barlake.operators.series import filter_by_interval
from barlake.operators.skew import broadcast_if_small, join_lookup
from barlake.schemas import BAR_KEY, DAILY, MEASURES, PRICES, SERIES
from barlake.scratch import materialize, materialize_to_parquet

# A close that rises or falls by more than this factor from the previous close is flagged as a bad print.
JUMP_FACTOR = 2


def file_report(files: DataFrame) -> DataFrame:
    """Report each raw file's read status and the number of records that cleaning drops, by reason."""
    has_valid_path = (
        cleaning.is_json_file()
        & parse_series_path(col("file_path"))["ticker"].isNotNull()
    )
    parsed = cleaning.with_records(
        files.select("file_path", when(has_valid_path, col("body")).alias("body"))
    )
    status = (
        when(~cleaning.is_json_file(), "ignored")
        .when(~has_valid_path, "rejected")
        .when(col("records").isNull(), "unreadable")
        .otherwise("read")
    )
    records = parsed.withColumn("verdict", status).withColumn(
        "record", explode_outer("records")
    )
    timestamped = records.withColumn("ts", parse_timestamp(col("record.begin")))
    valid_count = count(
        when(col("ts").isNotNull(), finite_or_null(col("record.close")))
    )
    return timestamped.groupBy("file_path", "verdict").agg(
        count("record").alias("record_count"),
        (count("record") - count("ts")).alias("no_time"),
        (count("ts") - valid_count).alias("no_close"),
        valid_count.alias("usable"),
    )


def duplicate_bars(files: DataFrame) -> DataFrame:
    """Report duplicate bars in the raw files: how the duplicates differ and which one deduplication keeps.

    Nearly all bars are unique, so a cheap count filters them out before the distinct counts run.
    """
    records = cleaning.filter_valid_records(
        cleaning.parse_raw_records(cleaning.series_files(files))
    )
    raw_bars = materialize_to_parquet(records.select(*BAR_KEY, "file_path", *MEASURES))
    duplicate_keys = (
        raw_bars.groupBy(*BAR_KEY).count().filter(col("count") > 1).select(*BAR_KEY)
    )
    return (
        join_lookup(
            raw_bars,
            materialize(duplicate_keys),
            BAR_KEY,
            "left_semi",
            spread_by="file_path",
        )
        .groupBy(*BAR_KEY)
        .agg(
            count("*").alias("copies"),
            count_distinct("file_path").alias("file_count"),
            count_distinct(struct(*MEASURES)).alias("variants"),
            F.min("close_price").alias("min_close"),
            F.max("close_price").alias("max_close"),
            cleaning.dedup_aggregate()["close_price"].alias("kept_close"),
            F.max("volume").alias("kept_volume"),
        )
    )


def implausible_bars(bars: DataFrame) -> DataFrame:
    """Return one row per bar and violated plausibility rule. Comparisons with null are not violations."""
    close = col("close_price")
    previous_close = col("previous_close")
    high = col("high_price")
    low = col("low_price")
    rules = {
        "non_positive_price": least(*PRICES) <= 0,
        "high_below_low": high < low,
        "outside_range": (greatest("open_price", close) > high)
        | (least("open_price", close) < low),
        "negative_volume": col("volume") < 0,
        "jump": (previous_close > 0)
        & ~close.between(previous_close / JUMP_FACTOR, previous_close * JUMP_FACTOR),
    }
    return with_previous_close(bars).select(
        *BAR_KEY, _explode_violated_rules(rules), close
    )


def missing_days(bars: DataFrame) -> DataFrame:
    """Return each range of consecutive trading days missing between a ticker's first and last daily bars.

    Gaps are detected as jumps in a ticker's trading day numbers, so the missing dates are never enumerated.
    """
    ticker_days = filter_by_interval(bars, DAILY).select(
        "ticker", bar_date().alias("day")
    )
    calendar = broadcast_if_small(
        with_global_row_number(ticker_days.select("day").distinct(), ["day"], "day_no")
    )
    next_day_no = lead("day_no").over(Window.partitionBy("ticker").orderBy("day_no"))
    gaps = (
        ticker_days.distinct()
        .join(calendar, "day")
        .select(
            "ticker",
            (col("day_no") + 1).alias("first_no"),
            (next_day_no - 1).alias("last_no"),
        )
        .withColumn("missing_days", (col("last_no") - col("first_no") + 1).cast("int"))
        .filter(col("missing_days") > 0)
    )
    return (
        gaps.join(calendar.toDF("first_missing", "first_no"), "first_no")
        .join(calendar.toDF("last_missing", "last_no"), "last_no")
        .select("ticker", "first_missing", "last_missing", "missing_days")
    )


def staged_violations(staged: DataFrame) -> DataFrame:
    """Count staged rows that violate Gold's key constraints or lack a measure required downstream, per rule and run."""
    key_cols = [*SERIES, "ts_text"]
    key_counts = (
        staged.withColumn("ts_text", strip_fractional_seconds(col("ts_text")))
        .groupBy("run_id", *key_cols)
        .agg(
            count("*").alias("rows"), count_if(_any_null(MEASURES)).alias("incomplete")
        )
    )
    rules = {
        "not_null": _any_null(key_cols),
        "unique": ~_any_null(key_cols) & (col("rows") > 1),
        "required_field": col("incomplete") > 0,
    }
    row_count = when(col("rule_name") == "required_field", col("incomplete")).otherwise(
        col("rows")
    )
    return _count_violations(key_counts, "run_id", rules, row_count)


def save_violations(saves: DataFrame, owners: DataFrame) -> DataFrame:
    """Count rows that violate the saved analyses table's constraints, per rule and save request."""
    saves_with_owner = join_lookup(
        saves, owners.select("username", "owner_id"), ["username"], "left", "save_id"
    )
    rules = {
        "not_null": _any_null(["username", "analysis_name", "source_code"]),
        "too_long": length("analysis_name") > MAX_ANALYSIS_NAME_LENGTH,
        "foreign_key": col("username").isNotNull() & col("owner_id").isNull(),
    }
    return _count_violations(saves_with_owner, "save_id", rules, lit(1))


def signup_violations(signups: DataFrame, owners: DataFrame) -> DataFrame:
    """Count rows that violate the owners table's constraints, per rule and signup."""
    first_new_signups = (
        signups.groupBy("username")
        .agg(F.min("signup_id").alias("signup_id"))
        .join(owners, "username", "left_anti")
        .select("signup_id", lit(True).alias("is_first"))
    )
    flagged_signups = (
        signups.groupBy("signup_id", "username")
        .count()
        .join(first_new_signups, "signup_id", "left")
    )
    rules = {
        "not_null": col("username").isNull(),
        "too_long": length("username") > MAX_USERNAME_LENGTH,
        "unique": col("username").isNotNull() & col("is_first").isNull(),
    }
    return _count_violations(flagged_signups, "signup_id", rules, col("count"))


def _any_null(columns: list[str]) -> Column:
    return greatest(*(col(name).isNull() for name in columns))


def _explode_violated_rules(rules: dict[str, Column]) -> Column:
    """Return a ``rule_name`` generator column that emits one row for each rule whose condition is true."""
    names = concat(
        *(
            when(is_violated, lit([name])).otherwise(array())
            for name, is_violated in rules.items()
        )
    )
    return explode(names).alias("rule_name")


def _count_violations(
    df: DataFrame, id_col: str, rules: dict[str, Column], row_count: Column
) -> DataFrame:
    violations = df.select("*", _explode_violated_rules(rules))
    return violations.groupBy("rule_name", col(id_col).alias("source_id")).agg(
        F.sum(row_count).alias("row_count")
    )
