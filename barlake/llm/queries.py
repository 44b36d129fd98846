"""Predefined queries over a corpus: a directory with ``documents``, ``labels`` and ``embeddings`` Parquet tables.

Each query applies one operator to a full table and returns digests in place of long texts. Where the result can be
expressed in SQL, a ``<QUERY>_SQL`` constant holds the equivalent DuckDB query, and the tests compare the two.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat_ws,
    crc32,
    sha2,
    transform,
)

from barlake.llm.batches import whole_text
from barlake.llm.bpe import Codec, round_trip, get_tokenizer_path
from barlake.llm.embedding_dedup import find_near_duplicates
from barlake.llm.jaccard_join import jaccard_join
from barlake.llm.language_id import identify_languages, train_language_model
from barlake.llm.line_dedup import dedup_lines
from barlake.llm.packing import pack_documents
from barlake.llm.quality import MIN_QUALITY_SCORE, score_quality, train_quality_model
from barlake.llm.secret_scan import BASE_RULES, find_secrets
from barlake.llm.token_counts import OffsetTokenizer, count_by_section
from barlake.operators.skew import repartition_small_scan

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"


def read_corpus_table(spark: SparkSession, corpus: str, name: str) -> DataFrame:
    """Read the named Parquet table from a corpus."""
    return spark.read.parquet(f"{corpus}/{name}.parquet")


def documents(spark: SparkSession, corpus: str) -> DataFrame:
    """Read the documents table, repartitioning if needed to use all cores."""
    return repartition_small_scan(read_corpus_table(spark, corpus, "documents"))


def held_out() -> Column:
    """Return a predicate for the holdout set: the third of documents used for evaluation and never for training."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def deduplicated_lines(spark: SparkSession, corpus: str) -> DataFrame:
    """Drop lines seen in earlier documents; return total and dropped line counts and the remaining text's digest."""
    deduped_df = dedup_lines(documents(spark, corpus).select("doc_id", "text"))
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", _sha256(whole_text()).alias("kept_sha256")
    )


DEDUPLICATED_LINES_SQL = r"""
WITH parts AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM parts),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
judged AS (SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def packed_sequences(spark: SparkSession, corpus: str) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return the position of each document chunk."""
    return pack_documents(
        documents(spark, corpus), Codec(get_tokenizer_path(WORD_VOCABULARY))
    )


def similar_documents(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's near-duplicate cluster and neighbor count (Jaccard >= 0.8 on five-word shingles)."""
    return jaccard_join(documents(spark, corpus)).select(
        "doc_id", "class_id", "n_links", "kept"
    )


SIMILAR_DOCUMENTS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[^\s\x0B\x1C-\x1F\x85\pZ]+') AS words FROM documents),
starts AS (SELECT doc_id, words, unnest(range(1, greatest(len(words) - 3, 2))) AS place FROM words),
shingles AS (SELECT DISTINCT doc_id, words[place:place + 4] AS shingle FROM starts),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON reached.other = links.one)
SELECT doc_id, min(other) AS class_id, (SELECT count(*) FROM links WHERE one = doc_id) AS n_links,
       doc_id = min(other) AS kept
FROM reached GROUP BY doc_id
"""


def similar_embeddings(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each vector's near-duplicate cluster and neighbor count (cosine similarity >= 0.9)."""
    return find_near_duplicates(read_corpus_table(spark, corpus, "embeddings"))


SIMILAR_EMBEDDINGS_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
links AS (
    SELECT a.vec_id AS one, b.vec_id AS other FROM usable a JOIN usable b ON a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) END >= 0.9),
reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT vec_id, links.other FROM reached JOIN links ON reached.other = links.one)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links, min(other) AS component_id,
       vec_id = min(other) AS kept
FROM reached GROUP BY vec_id
"""


def secret_spans(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's secret count per base rule, a digest of those spans, and the spans for all rules."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_secrets(documents(spark, corpus)).select(
        "doc_id",
        *(
            array_size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        _sha256(format_spans(filter_by_kind(*base_kinds))).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def document_languages(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict the language of every document with a model fitted on the training split."""
    model = train_language_model(documents(spark, corpus).filter(~held_out()))
    predictions_df = identify_languages(
        documents(spark, corpus).select("doc_id", "text"), model
    )
    return predictions_df.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "family"
    )


def section_token_counts(spark: SparkSession, corpus: str) -> DataFrame:
    """Count the tokens in each document's lead and in each of its paragraphs."""
    counts_df = count_by_section(
        documents(spark, corpus), OffsetTokenizer(get_tokenizer_path(BYTE_VOCABULARY))
    )
    return counts_df.withColumn("n_tokens", col("n_tokens").cast("long"))


def document_quality(spark: SparkSession, corpus: str) -> DataFrame:
    """Score the quality of every document with a model fitted on the training split's labels."""
    docs_df = documents(spark, corpus).select("doc_id", "text")
    model = train_quality_model(
        docs_df, read_corpus_table(spark, corpus, "labels").filter(~held_out())
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return score_quality(docs_df, model).select(
        "doc_id", held_out().alias("held_out"), "score", predicted
    )


def token_round_trip(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's token count and the digests of its token IDs and decoded text."""
    return round_trip(
        documents(spark, corpus), Codec(get_tokenizer_path(WORD_VOCABULARY))
    ).select(
        "doc_id",
        array_size("ids").cast("long").alias("n_tokens"),
        _sha256(array_join(col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        _sha256(col("decoded")).alias("decoded_sha256"),
    )


def _sha256(text: Column) -> Column:
    return sha2(text, 256)
