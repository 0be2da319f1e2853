"""Queries that apply each operator, with its production settings, to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverstar.llm.chat import deduplicate_conversations
from coverstar.llm.language import fit_language_model, identify_language
from coverstar.llm.mixing import mix_sources, estimate_token_count
from coverstar.llm.packing import pack_documents
from coverstar.llm.quality import fit_line_labeller, evaluate_quality
from coverstar.llm.simhash import near_duplicate_groups, to_hex
from coverstar.llm.tables import read_corpus_table
from coverstar.llm.token_files import read_token_files, write_token_files
from coverstar.llm.toxicity import fit_toxicity, score_toxicity
from coverstar.scratch import materialize, output_folder


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into cost-balanced 1,024-token sequences and return the position of each piece."""
    return explode_pieces(
        pack_documents(read_corpus_table(spark, data_dir, "documents"))
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with a checksum of the piece's token ids."""
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces"))
    checksum = F.crc32(F.expr("substring(ids, 4 * offset + 1, 4 * length)")).alias(
        "ids_crc32"
    )
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def rendered_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render logged conversations as ChatML, dropping duplicates and prefixes of other conversations."""
    return deduplicate_conversations(
        read_corpus_table(spark, data_dir, "conversations")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, share of content lines, and whether it passes the quality filter."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_line_labeller(docs, read_corpus_table(spark, data_dir, "labels"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    boilerplate = (
        F.size("boilerplate_spans").cast("bigint").alias("n_boilerplate_lines")
    )
    return evaluate_quality(docs, model).select(
        "doc_id", *count_cols, "base_failed", "kept", "content_share", boilerplate
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus-sized mixture with flattened source weights, with one row per document and epoch."""
    docs = read_corpus_table(spark, data_dir, "documents")
    token_counts = materialize(
        docs.select("doc_id", "source", estimate_token_count().alias("n_tokens"))
    )
    return mix_sources(token_counts, tokens=F.col("n_tokens"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum doc_id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id", to_hex(F.col("simhash")).alias("fingerprint"), "component_id"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans. A third of the labels are held out for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _assign_fold(3) == 1
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        F.col("is_toxic").cast("int").alias("predicted"),
        F.to_json("toxic_spans").alias("toxic_spans"),
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, token_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files with EOS id 2, then read back each one's offset, length and checksum."""
    folder = str(output_folder(spark, token_dir, "tokens"))
    write_token_files(read_corpus_table(spark, data_dir, "documents"), folder, end_id=2)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _assign_fold(4) == 2
    predictions = identify_language(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
