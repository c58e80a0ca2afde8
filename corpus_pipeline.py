"""Pipeline from raw documents to packed training sequences. Part of `txwatch.llm`.

Each stage is a function of (spark, docs, sf_dir), where `sf_dir` is the input table directory. All
stages but the last preserve the columns of `docs`, including any beyond `doc_id` and `text`. Every
stage drops rows with a null id and deduplicates by id, keeping the row whose text sorts last.
Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from txwatch.llm import packing, queries
from txwatch.llm.frames import deduplicate_by_id, settle
from txwatch.llm.jaccard_join import JaccardJoin
from txwatch.llm.repeated_passages import remove_repeated_passages


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier, including null or blank texts."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    rejected_df = queries.classify_documents(docs, sf_dir).filter("NOT keep")
    return _exclude_documents(docs, rejected_df)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Texts without words are not clustered."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    return _exclude_documents(
        docs, JaccardJoin(docs).components().filter("doc_id != component_id")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in earlier documents, and drop documents that lose every word.

    `n_chars` is recomputed for modified texts. Other rows, including null texts, are unchanged.
    """
    other_cols = [f"`{name}`" for name in docs.columns if name != "text"]
    deduped_df = remove_repeated_passages(
        docs.select("doc_id", "text", struct(*other_cols).alias("others"))
    )
    metadata = col("others")
    if "n_chars" in docs.columns:
        n_chars = when(col("n_removed") > 0, length("text")).otherwise(
            metadata["n_chars"]
        )
        metadata = metadata.withField("n_chars", n_chars)
    return deduped_df.filter("n_removed = 0 OR n_removed < n_words").select(
        *(
            col("text") if name == "text" else metadata[name].alias(name)
            for name in docs.columns
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a training sequence.

    A null text yields only the end token. Use `packing.assemble_sequences` to concatenate the
    chunks of each sequence.
    """
    chunks_df = queries.chunk_documents(deduplicate_by_id(docs, "doc_id", "text"))
    return packing.pack(chunks_df, queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("ngram_jaccard_join", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = queries.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs


def _exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    ids_df = settle(excluded_df.select("doc_id"))
    return docs.join(ids_df, docs["doc_id"] == ids_df["doc_id"], "left_anti")
