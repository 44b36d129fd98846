"""Transformations for owners and their saved analyses. Saved code is treated as data and never executed here."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc_nulls_first,
    explode,
    expr,
    length,
    lit,
    min_by,
    struct,
    when,
)

from barlake.operators.ordering import with_global_row_number, with_group_row_number
from barlake.operators.skew import join_lookup
from barlake.scratch import materialize

MAX_USERNAME_LENGTH = 50
MAX_ANALYSIS_NAME_LENGTH = 100
DEFAULT_ROLE = "user"

ANALYSIS_KEY = ["owner_id", "analysis_name"]

# Above this threshold, incrementing from the maximum id could overflow.
_ID_OVERFLOW_THRESHOLD = 2**62


def list_analyses(
    analyses: DataFrame, owners: DataFrame, username: str | None = None
) -> DataFrame:
    """List analyses, optionally for one user, numbered per owner by ``created_at`` descending with nulls first."""
    if username is not None:
        owners = owners.filter(col("username") == username)
    joined = join_lookup(
        analyses,
        owners.select("owner_id", "username"),
        ["owner_id"],
        "inner",
        "analysis_id",
    )
    numbered = with_group_row_number(
        joined, ["owner_id"], [desc_nulls_first("created_at"), "analysis_id"], "list_no"
    )
    return numbered.select(
        "analysis_id",
        "username",
        col("list_no").cast("int"),
        "analysis_name",
        "source_code",
    )


def assign_unused_ids(
    df: DataFrame, order_by: str, existing: DataFrame, id_column: str
) -> DataFrame:
    """Assign consecutive ``id_column`` values that are not in ``existing``, ordered by ``order_by``."""
    numbered = with_global_row_number(df, [order_by], id_column)
    id_offset = existing.agg(F.max(id_column)).first()[0] or 0
    if id_offset > _ID_OVERFLOW_THRESHOLD:
        used_ids = existing.select(col(id_column).alias("id"))
        id_offset = _find_free_id_range_start(used_ids, max(numbered.count(), 1)) - 1
    return numbered.withColumn(id_column, col(id_column) + id_offset)


def signup_rejection_reason() -> Column:
    """Return the reason a signup fails row-level validation, or null if it passes. Uniqueness is not checked."""
    username = col("username")
    return when(username.isNull(), "no_username").when(
        length(username) > MAX_USERNAME_LENGTH, "too_long"
    )


def get_new_owners(signups: DataFrame, owners: DataFrame) -> DataFrame:
    """Return new owners, without ids, from the first valid signup for each available username."""
    return (
        signups.filter(signup_rejection_reason().isNull())
        .groupBy("username")
        .agg(
            F.min("signup_id").alias("signup_id"),
            min_by("requested_at", "signup_id").alias("created_at"),
        )
        .join(owners, "username", "left_anti")
        .withColumn("owner_role", lit(DEFAULT_ROLE))
    )


def rejected_signups(signups: DataFrame, owners: DataFrame) -> DataFrame:
    """Return the deduplicated signups that did not create an owner, with the rejection ``reason``."""
    accepted_ids = owners.select("signup_id").dropna()
    reason = coalesce(signup_rejection_reason(), lit("username_taken"))
    return (
        signups.distinct()
        .join(accepted_ids, "signup_id", "left_anti")
        .withColumn("reason", reason)
    )


def validate_saves(saves: DataFrame, owners: DataFrame) -> DataFrame:
    """Add the user's ``owner_id`` and a rejection ``reason`` (null if valid) to each save request."""
    name = col("analysis_name")
    reason = (
        when(col("username").isNull(), "no_username")
        .when(col("owner_id").isNull(), "unknown_user")
        .when(name.isNull(), "no_name")
        .when(col("source_code").isNull(), "no_code")
        .when(length(name) > MAX_ANALYSIS_NAME_LENGTH, "name_too_long")
    )
    saves_with_owner = join_lookup(
        saves, owners.select("username", "owner_id"), ["username"], "left", "save_id"
    )
    return saves_with_owner.withColumn("reason", reason)


def compute_net_changes(validated_saves: DataFrame) -> DataFrame:
    """Reduce valid saves to one row per owner and name, with the first save's timestamp and the last save's code."""
    revision_exprs = {
        "created_at": col("saved_at"),
        "created_by_save": col("save_id"),
        "code_from_save": col("save_id"),
    }
    return merge_revisions(
        validated_saves.filter(col("reason").isNull()).withColumns(revision_exprs),
        ANALYSIS_KEY,
    )


def merge_revisions(revisions: DataFrame, keys: list[str]) -> DataFrame:
    """Merge revisions into one analysis per key, keeping the earliest save's creation time and the latest save's code.

    Revisions are ordered by save id, with nulls treated as oldest. A late or replayed save therefore never overwrites
    newer code, and an existing analysis keeps its creation time.
    """
    first = F.min(struct("created_by_save", "created_at"))
    last = F.max(struct("code_from_save", "source_code"))
    return (
        revisions.groupBy(*keys)
        .agg(first.alias("first"), last.alias("last"))
        .select(*keys, "first.*", "last.*")
    )


def assign_analysis_ids(changes: DataFrame, existing: DataFrame) -> DataFrame:
    """Assign ids to materialized :func:`compute_net_changes` rows: every existing id matching the key, or else a new one."""
    existing_ids = existing.select("analysis_id", *ANALYSIS_KEY)
    matches = join_lookup(
        existing_ids,
        changes.select(*ANALYSIS_KEY),
        ANALYSIS_KEY,
        "left_semi",
        spread_by="analysis_id",
    )
    matched_ids = materialize(matches.distinct())
    updates = join_lookup(
        matched_ids, changes, ANALYSIS_KEY, "inner", spread_by="analysis_id"
    )
    inserts = changes.join(
        matched_ids.select(*ANALYSIS_KEY).distinct(), ANALYSIS_KEY, "left_anti"
    )
    return updates.unionByName(
        assign_unused_ids(inserts, "created_by_save", existing_ids, "analysis_id")
    )


def _find_free_id_range_start(used_ids: DataFrame, block_size: int) -> int:
    """Return the start of the lowest unused, aligned block of ``block_size`` positive ids. Used when ids near overflow."""
    used_blocks = (
        used_ids.filter(col("id") > 0)
        .select(expr(f"(id - 1) div {block_size}").alias("block"))
        .distinct()
    )
    candidates = used_blocks.select(
        explode(array(lit(0), col("block") + 1)).alias("block")
    )
    return (
        candidates.distinct()
        .join(used_blocks, "block", "left_anti")
        .agg(F.min("block"))
        .first()[0]
        * block_size
        + 1
    )
