"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns their table again;
the last returns the pieces of the packed sequences.  `run` writes every stage's result
to the shared checkpoint folder, so a lost executor never replays an earlier stage.

All stages take documents with the columns doc_id and text, and any others, whatever their
names.  A null or empty text is never rejected; it is packed as an empty document.  Rows that
repeat are rejected or kept together.  An empty table gives an empty one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantweave.llm import toxicity
from quantweave.llm.decontamination import find_items
from quantweave.llm.jaccard_join import near_duplicate_groups
from quantweave.llm.packing import pack_documents
from quantweave.llm.substring_dedup import remove_repeated_passages
from quantweave.llm.tables import read, written


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id is not among the rejected."""
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that their nearest labelled neighbours call toxic.

    A document's own label has no say in it.  A text without any term of the labelled ones has
    no neighbours and stays, unless most labels are toxic.
    """
    examples = toxicity.learn_from_tables(docs, read(spark, folder, "labels"))
    return without(docs, toxicity.score_toxicity(docs, examples).where(F.col("score") >= toxicity.THRESHOLD))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group; texts without words have no group."""
    return without(docs, near_duplicate_groups(docs).where("doc_id != component_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that stand in several places; `n_chars`, if there is one, follows the text."""
    names = [f"c{i}" for i in range(len(docs.columns))]
    cut = remove_repeated_passages(docs.toDF(*names), names[docs.columns.index("text")])
    cut = cut.select(names).toDF(*docs.columns)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without(docs, find_items(docs, read(spark, folder, "benchmark", "item_id", "text")))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table `documents` of `folder`."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
