"""Predefined queries over the ``documents``, ``labels``, ``benchmark`` and ``embeddings`` tables.

Each query takes ``(spark, tables)``, where ``tables`` is the input directory, and applies one
operator to the whole corpus. Tokenizer files are loaded from ``TOKENIZER_DIR``. Queries expressible
in SQL have a ``.sql`` file of the same name next to this module, which the tests run in DuckDB.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.llm import (
    bpe,
    contamination,
    divergence,
    exact,
    licenses,
    lines,
    near_duplicates,
    packing,
    quality,
    substrings,
    token_counts,
    token_files,
    vector_codes,
)
from cardmill.llm.corpus import read_corpus_table
from cardmill.llm.vocabulary import tokenizer_path
from cardmill.sources.storage import scratch_folder
from cardmill.sources.tables import table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 1024
END_ID = 1
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def held_out() -> Column:
    """Return whether ``doc_id`` is in the evaluation split, a hash-based third of all ids."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def training_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Return the labels in the training split."""
    return read_corpus_table(spark, tables, "labels").filter(~held_out())


def _n_tokens() -> Column:
    return (F.octet_length("ids") / 4).cast("long").alias("n_tokens")


def deduplicated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    docs = read_corpus_table(spark, tables, "documents").select("doc_id", "text")
    deduped = lines.drop_lines(
        docs, lines.duplicate_lines(docs), report_as="removed_lines"
    )
    return deduped.withColumn("n_removed", F.size("removed_lines").cast("long"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize each document after removing passages of 50+ words found in an earlier document."""
    docs = read_corpus_table(spark, tables, "documents")
    return substrings.remove_repeated_passages(docs).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2("text", 256).alias("kept_sha256"),
        "repeats",
    )


def count_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    docs = read_corpus_table(spark, tables, "documents")
    counts = token_counts.count_tokens(docs, tokenizer_path(BYTE_TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def bpe_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded text."""
    return round_trip_digests(read_corpus_table(spark, tables, "documents")).drop("ids")


def round_trip_digests(docs: DataFrame) -> DataFrame:
    """Encode and decode ``docs``, returning token counts, digests and packed 32-bit ``ids``."""
    return bpe.round_trip(docs, tokenizer_path(WORD_TOKENIZER), as_bytes=True).select(
        "doc_id",
        _n_tokens(),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
        "ids",
    )


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and identify the document to keep per group."""
    return exact.find_exact_duplicates(read_corpus_table(spark, tables, "documents"))


def near_duplicate_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster near duplicates, labelling each cluster by its smallest id (the document to keep)."""
    docs = read_corpus_table(spark, tables, "documents")
    return near_duplicates.near_duplicate_groups(docs).drop("key")


def packed_token_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Write bit-packed token ids, read them back and return each document's offset and checksum."""
    docs = read_corpus_table(spark, tables, "documents")
    store = scratch_folder(spark, "tokens")
    token_files.write_token_store(docs, store, tokenizer_path(WORD_TOKENIZER), END_ID)
    index = token_files.read_token_index(spark, store)
    return token_files.read_token_ids(index, store, as_bytes=True).select(
        "doc_id", "start", _n_tokens(), F.crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a model on the training split and predict each document's probability of high quality."""
    statistics = quality.document_statistics(
        read_corpus_table(spark, tables, "documents")
    )
    model = quality.fit_quality_model(statistics, training_labels(spark, tables))
    return statistics.select(
        "doc_id", held_out().alias("held_out"), model.score("statistics").alias("score")
    ).withColumn("predicted", (F.col("score") >= quality.MIN_QUALITY_SCORE).cast("int"))


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Flag documents containing benchmark items, with each match's item id, similarity and span."""
    docs = read_corpus_table(spark, tables, "documents")
    matches = contamination.find_benchmark_matches(
        docs, read_corpus_table(spark, tables, "benchmark")
    )
    match = F.struct("item_id", "similarity", "start_word", "end_word")
    doc_matches = matches.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(match)).alias("matches")
    )
    return (
        docs.select("doc_id")
        .join(
            doc_matches.toDF("leaky_id", "matches"),
            F.expr("doc_id <=> leaky_id"),
            "left",
        )
        .selectExpr(
            "doc_id",
            "matches IS NOT NULL AS contaminated",
            "coalesce(array_max(matches.similarity), 0D) AS similarity",
            "coalesce(matches, array()) AS matches",
        )
    )


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's license notices and spans, scored by the highest similarity.

    The base columns cover only exact matches of :data:`BASE_PHRASES`.
    """

    def format_labels(notices_col: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(f"{notices_col}.label")), ",")

    base_matches = F.filter(
        "notices", lambda x: (x.edits == 0) & x.phrase.isin(*BASE_PHRASES)
    )
    scanned = licenses.scan_licenses(read_corpus_table(spark, tables, "documents"))
    return scanned.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start_word").alias("first_word"),
        F.array_max("base.start_word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("notices").alias("labels"),
        F.coalesce(F.array_max("notices.similarity"), F.lit(0.0)).alias("score"),
        "notices",
    )


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Pack documents into sequences and return each segment's position and checksum."""
    docs = read_corpus_table(spark, tables, "documents")
    segments = packing.pack_documents(docs, tokenizer_path(WORD_TOKENIZER), END_ID)
    return segments.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def source_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """Return pairwise source divergences and each source's distinctive terms, per language."""
    terms = divergence.count_terms(read_corpus_table(spark, tables, "documents"))

    def to_output_schema(part_name: str, df: DataFrame, item_col: str) -> DataFrame:
        columns = f"'{part_name}' AS part", f"{item_col} AS item", "divergence AS value"
        return df.selectExpr("lang", "source", *columns, "rank")

    pairs = to_output_schema(
        "pair", divergence.source_divergences(terms), "other_source"
    )
    return pairs.union(
        to_output_schema("term", divergence.distinctive_terms(terms), "term")
    )


def compressed_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Quantize embeddings to eight-entry hex codes and report per-vector and per-label error."""
    vectors = vector_codes.to_integer_vectors(
        spark.read.parquet(table_path(tables, "embeddings"))
    )
    codebooks = vector_codes.fit_codebooks(vectors)
    hex_codes = F.transform("codes", lambda code: F.lpad(F.hex(code), 2, "0"))
    return vector_codes.with_label_error(
        vector_codes.encode_vectors(vectors, codebooks)
    ).select(
        "vec_id",
        F.lower(F.array_join(hex_codes, "")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.sha256).alias("codebooks_sha256"),
    )
