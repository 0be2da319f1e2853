"""Pipeline that turns raw documents into packed training sequences using the `coverstar.llm` operators.

Each stage takes the previous stage's output and the data directory, whose labelled documents are used to
train the classifiers. Every stage except the last is a filter that preserves all input columns, regardless
of their names. Duplicate rows are kept or dropped together until the near-duplicate stage deduplicates them.
Nulls only cause a row to be dropped when they are in the text column. Texts are never truncated, and empty
input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverstar.llm.language import fit_language_model, identify_language
from coverstar.llm.mixing import MixingPolicy, mix_sources
from coverstar.llm.packing import pack_documents
from coverstar.llm.queries import explode_pieces
from coverstar.llm.simhash import drop_near_duplicates
from coverstar.llm.tables import read_corpus_table
from coverstar.llm.toxicity import fit_toxicity, score_toxicity
from coverstar.scratch import materialize

MIN_LANGUAGE_SCORE = 0.8
# Mixing runs right after deduplication, so downsample large sources but do not upsample small ones.
# At most a third of the tokens may be dropped.
MIXING = MixingPolicy(target_entropy=0.99, max_epochs=1, min_size=2 / 3)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with an unknown or low-confidence language, or with no letters (including null text).

    Known languages are the `lang` values of the documents in `sf_dir`. If there are none, all rows are dropped.
    """
    model = fit_language_model(read_corpus_table(spark, sf_dir, "documents"))
    scored_df = identify_language(_select_with_row_struct(docs, "text"), model)
    return scored_df.filter(F.col("lang_score") >= MIN_LANGUAGE_SCORE).select(
        "document.*"
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. If there are no training labels, all rows are kept."""
    model = fit_toxicity(
        read_corpus_table(spark, sf_dir, "documents"),
        read_corpus_table(spark, sf_dir, "labels"),
    )
    return (
        score_toxicity(_select_with_row_struct(docs, "text"), model)
        .filter("NOT is_toxic")
        .select("document.*")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates and duplicate rows, keeping the lowest doc_id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample overrepresented sources. Documents with a null source are treated as a single source."""
    return mix_sources(
        _select_with_row_struct(docs, "doc_id", "source", "text"), MIXING
    ).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1,024-token sequences and return the position of each document piece."""
    return explode_pieces(pack_documents(docs))


PIPELINE_STAGES: list[
    tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]
] = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result in the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _select_with_row_struct(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select an operator's input columns, plus the full row as a struct so its output cannot overwrite the originals."""
    return docs.select(*input_cols, F.struct("*").alias("document"))
