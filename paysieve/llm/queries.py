"""Jobs that run each corpus operator on an input directory and return a compact result per document or piece.

The directory contains the Parquet tables `documents` (doc_id, text, lang), `labels` (doc_id, quality, toxic) and
`benchmark` (item_id, text). Jobs that train a model hold out documents by the CRC-32 of their id and flag them for
evaluation. Documents with a null id are neither used for training nor flagged as held out.
"""

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.llm import (
    decontamination,
    kneser_ney,
    language,
    near_duplicates,
    packing,
    quality_crf,
    quality_rules,
    substrings,
    toxicity,
)

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_LAYOUT = packing.PackingConfig(end_id=2)
TOXIC_FROM, GOOD_FROM = 0.7, 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the packing tokenizer's path in `tokenizer_dir` (default: the TOKENIZER_DIR environment variable)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def definition(name: str) -> str:
    """Return the reference DuckDB SQL that defines the output of job `name`. It is not designed to scale."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def _in_fold(num_folds: int, fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def _held_out_flag(held_out: Column) -> Column:
    return F.coalesce(held_out, F.lit(False)).alias("held_out")


def _training_labels(
    spark: SparkSession, data_dir: str, column: str, held_out: Column
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", F.col(column).alias("label"))
    )


def _select_predictions(
    scored: DataFrame, column: str, threshold: float, held_out: Column
) -> DataFrame:
    predicted = (F.col(column) >= threshold).cast("int")
    return scored.select(
        "doc_id",
        _held_out_flag(held_out),
        F.col(column).alias("score"),
        predicted.alias("predicted"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(3, 1)
    model = toxicity.fit(docs, _training_labels(spark, data_dir, "toxic", held_out))
    return _select_predictions(
        toxicity.score(docs, model), "toxicity", TOXIC_FROM, held_out
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the group's canonical document."""
    groups = near_duplicates.find_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, distances from its language profile, and pass/fail flags."""
    docs = read_table(spark, data_dir, "documents")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    results = quality_rules.apply_quality_rules(docs, quality_rules.fit(docs))
    return results.select(
        "doc_id", *count_cols, "base_failed", "kept", "char_distance", "word_distance"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents, returning word counts and a digest of the remaining words."""
    deduplicated = substrings.remove_repeats(read_table(spark, data_dir, "documents"))
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("kept_text", F.lit("")), r"\s(?:\s+|(?<! ))", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(4, 2)
    predictions = language.identify_language(docs, language.fit(docs.filter(~held_out)))
    return predictions.select(
        "doc_id",
        _held_out_flag(held_out),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    pieces = packing.pack(
        read_table(spark, data_dir, "documents"),
        tokenizer_file(tokenizer_dir),
        SEQUENCE_LAYOUT,
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word 10-gram overlap with benchmark items, and a digest of the matched item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    item_cols = [
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
    ]
    report = decontamination.find_contamination(docs, benchmark)
    return report.select("doc_id", "n_words", "n_hit", *item_cols, "contaminated")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's trigram and unigram log probabilities under a model trained on 90% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(10, 0)
    model = kneser_ney.fit(docs.filter(~held_out))
    return kneser_ney.score(docs, model).select(
        "doc_id",
        _held_out_flag(held_out),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_log10_probability").alias("base_score"),
        F.col("log10_probability").alias("score"),
        "perplexity",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good quality with a model trained on 80% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(5, 0)
    model = quality_crf.fit(
        docs, _training_labels(spark, data_dir, "quality", held_out)
    )
    return _select_predictions(
        quality_crf.score(docs, model), "quality", GOOD_FROM, held_out
    )
