import random

import pyarrow.parquet as pq

from barlake.llm.line_dedup import dedup_lines
from barlake.llm.line_index import HASH_COLUMNS, LineIndex
from barlake.llm.queries import deduplicated_lines
from tests.llm.support import (
    assert_corpus_query_matches_sql,
    corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, values

DUPLICATE_LINE = "A line that many hold"


def reference_line_dedup(rows):
    def normalize(line):
        return line.encode().strip().lower().decode()

    first_doc_ids = {}
    for doc_id, text in sorted(rows):
        for line in text.split("\n"):
            first_doc_ids.setdefault(normalize(line), doc_id)
    return [
        (
            doc_id,
            "\n".join(
                line
                for line in text.split("\n")
                if len(normalize(line)) < 10 or first_doc_ids[normalize(line)] == doc_id
            ),
        )
        for doc_id, text in sorted(rows)
    ]


def test_deduplicates_known_examples_and_edge_case_rows(spark):
    rows = [
        (7, f"{DUPLICATE_LINE}\nshort one\n{DUPLICATE_LINE}\nÜber zehn Zeichen"),
        (
            9,
            f"\t A LINE THAT MANY HOLD\x0b\r\nshort one\nüber zehn Zeichen\nÜBER ZEHN ZEICHEN\n\xa0{DUPLICATE_LINE}\n",
        ),
        (11, DUPLICATE_LINE),
        (11, DUPLICATE_LINE),
        (11, f"Only this one has it\n{DUPLICATE_LINE}"),
        (12, None),
        (13, ""),
        (14, "\n".join([DUPLICATE_LINE, "x"] * 100_000)),
        (None, f"{DUPLICATE_LINE}\nOnly this one has it"),
    ]
    docs = with_conflicting_columns(corpus(spark, rows))
    result_df = dedup_lines(docs, batches=2)
    assert result_df.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert values(result_df, "doc_id", "n_lines", "n_dropped", "text") == [
        (None, 2, 0, rows[-1][1]),
        (7, 4, 0, rows[0][1]),
        (9, 6, 2, f"short one\nüber zehn Zeichen\n\xa0{DUPLICATE_LINE}\n"),
        (11, 1, 1, ""),
        (11, 1, 1, ""),
        (11, 2, 1, "Only this one has it"),
        (12, 1, 0, None),
        (13, 1, 0, ""),
        (14, 200_000, 100_000, "\n".join(["x"] * 100_000)),
    ]


def test_incremental_dedup_matches_full_dedup_and_is_idempotent(spark, tmp_path):
    rng = random.Random(1)
    index_dir = tmp_path / "the lines' index"
    line_pool = [generate_text(4, seed) for seed in range(150)]
    rows = [
        (doc_id, "\n".join([DUPLICATE_LINE, *rng.choices(line_pool, k=4)]))
        for doc_id in range(-30, 30)
    ]

    def dedup_batch(batch):
        index = LineIndex(spark, str(index_dir), fanout=2)
        return values(
            dedup_lines(corpus(spark, batch), index, batches=2), "doc_id", "text"
        )

    first_result = dedup_batch(rows[:30])
    second_result = dedup_batch(rows[30:])
    assert first_result + second_result == reference_line_dedup(rows)
    (compacted_run,) = LineIndex(spark, str(index_dir)).runs()
    assert compacted_run[:3] == (2, 0, 3)
    for file in (index_dir / compacted_run.name).glob("*.parquet"):
        hashes = pq.read_table(file)["high"].to_pylist()
        assert hashes == sorted(set(hashes))
    assert dedup_batch(rows[30:]) == second_result


def test_bucketed_join_does_not_shuffle_index_run(spark):
    index = LineIndex(spark)
    line_hashes_df = make_df(
        spark, [(1, 1, 1), (2, 2, 2)], "high long, low long, doc_id long"
    )
    index.add(line_hashes_df)
    joined_df = index.bucketed(line_hashes_df).join(
        index.read(index.runs()[0]), HASH_COLUMNS, "left_anti"
    )
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange") == 1


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(corpus(spark, [])).collect() == []


def test_query_matches_sql(spark, snapshot):
    assert_corpus_query_matches_sql(deduplicated_lines, spark, snapshot)
