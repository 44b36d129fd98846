"""Tests for owners, saved analyses and task records. All usernames are fictional."""

import pytest

from barlake.operators.accounts import list_analyses
from barlake.operators.tasks import current_records
from barlake.plans.registry import Registry
from barlake.schemas import (
    ANALYSIS_SAVES,
    OWNERS,
    SAVED_ANALYSES,
    SIGNUPS,
    TASK_PATCHES,
)
from tests import awkward
from tests.support import DAY, START, make_df, values


@pytest.fixture
def registry(spark, tmp_path):
    registry = Registry(spark, str(tmp_path))
    registry.owners.append(
        make_df(spark, [(1, "ann", "admin"), (2, "bo", "user")], OWNERS)
    )
    registry.analyses.append(
        make_df(
            spark, [(7, 1, "a", "v1", START), (8, 2, "a", "v1", START)], SAVED_ANALYSES
        )
    )
    return registry


def test_register_adds_available_usernames_once_and_reports_rejects(spark, registry):
    usernames = ["cy", "ann", None, "x" * 51, "cy", "Ann"]
    signups_df = make_df(
        spark,
        [(signup_id, START, name) for signup_id, name in enumerate(usernames)] * 2,
        SIGNUPS,
    )
    registry.register(signups_df)
    expected = [(1, "ann", None), (2, "bo", None), (3, "cy", 0), (4, "Ann", 5)]
    assert (
        values(registry.owners.read(), "owner_id", "username", "signup_id") == expected
    )
    rejected_rows = values(
        spark.read.parquet(f"{registry.reports}/rejected_signups"),
        "signup_id",
        "reason",
    )
    assert rejected_rows == [
        (1, "username_taken"),
        (2, "no_username"),
        (3, "too_long"),
        (4, "username_taken"),
    ]
    registry.register(signups_df)
    assert (
        values(registry.owners.read(), "owner_id", "username", "signup_id") == expected
    )


def test_register_allocates_unused_ids_when_max_id_is_taken(spark, registry):
    registry.owners.append(make_df(spark, [(2**63 - 1, "max")], registry.owners.schema))
    registry.register(make_df(spark, [(1, START, "cy"), (2, START, "di")], SIGNUPS))
    assert values(registry.owners.read(), "owner_id") == [1, 2, 3, 4, 2**63 - 1]


def test_late_and_duplicate_saves_do_not_overwrite_newer_code(spark, registry):
    def make_saves(*rows):
        return make_df(
            spark,
            [(save_id, START + save_id * DAY, *rest) for save_id, *rest in rows],
            ANALYSIS_SAVES,
        )

    newer_df = make_saves((5, "ann", "a", "v5"), (6, "ann", "b", "v6"))
    older_df = make_saves(
        (2, "ann", "a", "v2"),
        (3, "ann", "b", "v3"),
        (4, "nobody", "a", "v4"),
        (9, "ann", "a", None),
    )
    for batch_df in (newer_df, older_df, newer_df):
        registry.save(batch_df)
    assert values(registry.saved_analyses()) == [
        (7, 1, "a", "v5", START, False),
        (8, 2, "a", "v1", START, False),
        (9, 1, "b", "v6", START + 3 * DAY, True),
    ]
    rejected_df = spark.read.parquet(f"{registry.reports}/rejected_saves")
    assert values(rejected_df, "save_id", "reason") == [
        (4, "unknown_user"),
        (9, "no_code"),
    ]


def test_list_analyses_filters_by_owner(registry):
    assert values(
        list_analyses(registry.analyses.read(), registry.owners.read(), "bo"),
        "analysis_id",
    ) == [8]


def test_merging_patches_matches_sequential_replay(spark):
    patches, records = awkward.task_patches(), {}
    for _, _, operation, task_id, label, *fields in sorted(set(patches)):
        if operation == "add":
            records[task_id] = [label, 0, "Queued", "PENDING"]
        elif operation == "delete":
            records.pop(task_id, None)
        elif operation == "update" and task_id in records:
            records[task_id][1:] = [
                old if new in (None, "") else new
                for old, new in zip(records[task_id][1:], fields)
            ]
    assert len(records) > 5
    expected = sorted((task_id, *record) for task_id, record in records.items())
    assert values(current_records(make_df(spark, patches, TASK_PATCHES))) == expected
