"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous stage, and all but the last preserve their input columns. See the
operator docstrings for null and duplicate handling. Empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.llm import (
    decontamination,
    frames,
    language,
    near_duplicates,
    packing,
    queries,
    substrings,
)


def _nest_other_columns(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, and nest the non-text columns in `others` so operators cannot overwrite them."""
    return docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("others")
    )


def _restore_columns(
    nested_df: DataFrame, docs: DataFrame, **overrides: Column
) -> DataFrame:
    """Flatten `nested_df` back to the columns of `docs`, applying any column `overrides`."""
    overrides = {"text": F.col("text"), **overrides}
    return nested_df.select(
        *(
            overrides.get(name, F.col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in the corpus's `lang` column."""
    return _restore_columns(
        language.filter_by_language_score(
            _nest_other_columns(docs), language.fit(docs)
        ),
        docs,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id from each group of near duplicates."""
    return near_duplicates.deduplicate(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages seen in an earlier document, update `n_chars`, and drop documents that lose all words."""
    changed = F.col("n_removed") > 0
    deduped_df = substrings.remove_repeats(_nest_other_columns(docs)).filter(
        ~changed | (F.col("n_removed") < F.col("n_words"))
    )
    n_chars = F.when(changed, F.length("kept_text")).otherwise(F.col("others.n_chars"))
    return _restore_columns(deduped_df, docs, text=F.col("kept_text"), n_chars=n_chars)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with an item of the `benchmark` table in `sf_dir`."""
    report_df = decontamination.find_contamination(
        _nest_other_columns(docs), queries.read_table(spark, sf_dir, "benchmark")
    )
    return _restore_columns(report_df.filter(~F.col("contaminated")), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 4,096-token sequences, returning one row per chunk with its token ids."""
    packed_df = packing.pack(docs, queries.tokenizer_file(), queries.SEQUENCE_LAYOUT)
    return packed_df.withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Each output is retained until the next is materialized."""

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return queries.read_table(spark, sf_dir, "documents")
        _, stage = STAGES[num_stages - 1]
        return frames.store_and_cleanup(
            spark, lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))
