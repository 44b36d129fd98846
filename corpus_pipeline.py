"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the corpus directory. All but the last return the columns
of ``documents``, updating ``n_chars`` when the text changes. Stages use only ``doc_id`` and the full, untruncated
``text``; other columns pass through regardless of their names or nulls. Empty input produces empty output.

Usage: ``spark-submit corpus_pipeline.py CORPUS OUTPUT``.
"""

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from barlake.llm.bpe import Codec, get_tokenizer_path
from barlake.llm.jaccard_join import drop_near_duplicates
from barlake.llm.line_dedup import dedup_lines
from barlake.llm.packing import assemble_sequences, pack_documents
from barlake.llm.quality import drop_low_quality, train_quality_model
from barlake.llm.queries import WORD_VOCABULARY, read_corpus_table, documents
from barlake.llm.secret_scan import redact_secrets
from barlake.operators.skew import repartition_small_scan
from barlake.scratch import new_folder_path, parquet_writer, scratch_scope
from barlake.session import build_session
from barlake.sources.folders import HadoopFileSystem, escape_glob


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the corpus's labelled documents.

    Rows are scored independently, including duplicates and null ids, and null text is treated as empty. A score of
    exactly 0.5 passes, so all rows are kept when there are no labels.
    """
    model = train_quality_model(
        documents(spark, sf_dir), read_corpus_table(spark, sf_dir, "labels")
    )
    return drop_low_quality(docs, model)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop lines that also occur in a document with a smaller id. A document with no lines left is kept as empty text.

    Rows with a null text or id are unchanged, and rows that share an id are not deduplicated against each other.
    """
    return _update_char_counts(dedup_lines(docs, counts=False))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    Null, empty and blank texts form one group, including those emptied by line deduplication. Rows that share an id
    are kept or dropped together, and rows with a null id are kept.
    """
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask every secret, using a single mask for overlapping matches. All rows are kept, and null text stays null."""
    return _update_char_counts(redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of every row, including duplicates and null ids, to a sequence of 2,048 tokens.

    Null or empty text becomes a single end token, and chunks of equal length are packed in id order.
    """
    return pack_documents(docs, Codec(get_tokenizer_path(WORD_VOCABULARY)))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus's documents. Each reads the previous stage's output from the shared directory.

    A stage's scratch tables are deleted as soon as its output is written, so they do not accumulate across stages.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = new_folder_path(spark, name)
        with scratch_scope(spark):
            parquet_writer(stage(spark, repartition_small_scan(docs), sf_dir)).save(
                stage_dir
            )
        docs = spark.read.parquet(escape_glob(stage_dir))
    return docs


def run_pipeline(spark: SparkSession, corpus: str, output: str) -> DataFrame:
    """Write each stage's result to ``output/<stage>`` and the token sequences to ``output/sequences``.

    Results are committed atomically and completed stages are skipped, so rerunning resumes an interrupted build.
    """
    fs = HadoopFileSystem(spark, output)

    def load_or_compute(name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        if not fs.exists(f"{output}/{name}"):
            with scratch_scope(spark), fs.temporary(
                f"{output}/staging-"
            ) as staging_dir:
                parquet_writer(compute()).save(f"{staging_dir}/rows")
                fs.move(f"{staging_dir}/rows", f"{output}/{name}")
        return spark.read.parquet(escape_glob(f"{output}/{name}"))

    results = [read_corpus_table(spark, corpus, "documents")]
    for name, stage in STAGES:
        results.append(
            load_or_compute(
                name, partial(stage, spark, repartition_small_scan(results[-1]), corpus)
            )
        )
    *_, cleaned_docs, packing_plan = results
    return load_or_compute(
        "sequences",
        lambda: assemble_sequences(
            repartition_small_scan(cleaned_docs),
            packing_plan,
            Codec(get_tokenizer_path(WORD_VOCABULARY)),
        ),
    )


def _update_char_counts(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars",
        coalesce(length("text"), "n_chars").cast(docs.schema["n_chars"].dataType),
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output",
        help="a folder for the results; the same one again resumes a stopped build",
    )
    run_pipeline(build_session(), **vars(parser.parse_args()))
