"""From raw documents to token ids for training, in five stages.

Each stage reads all that the one before kept, and is written before the next
begins, so a lost executor never repeats finished stages.  ``sf_dir`` is the
folder of the input tables; stages read labels and benchmark items from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecell.llm.benchmark_leaks import find_leaks
from ridecell.llm.near_duplicates import near_duplicates
from ridecell.llm.quality_rules import rejected_documents
from ridecell.llm.sampled_pieces import decode_pieces, sample_pieces
from ridecell.llm.shared_passages import remove_shared_passages
from ridecell.llm.vocabulary import tokenizer_file
from ridecell.llm.work import Workspace, documents
from ridecell.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed limits or a rule learned from the labels."""
    return docs.join(rejected_documents(docs, read_table(spark, sf_dir, "labels")), "doc_id", "left_anti")


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate class."""
    others = near_duplicates(docs).where("doc_id != class_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti")


def shared_passage_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that documents share; a document may be left with an empty text."""
    cut = remove_shared_passages(docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")))
    return cut.select(docs.columns)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = find_leaks(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti")


def piece_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sampled piece ids of every document left, and the text that these ids decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    return decode_pieces(sample_pieces(docs, model), model)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_duplicate_removal),
    ("shared-passage removal", shared_passage_removal),
    ("benchmark decontamination", benchmark_decontamination),
    ("piece encoding", piece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the encoded documents."""
    work = Workspace(spark, "corpus-pipeline")
    docs = documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        docs = work.save(stage(spark, docs, sf_dir), f"stage{number}")
        if number:
            work.drop(f"stage{number - 1}")
    return docs
