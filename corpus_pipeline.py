"""Pipeline from raw documents to packed training sequences, built on the ``riskloom.llm`` operators.

Each stage takes a Spark session, the previous stage's output, and the input table directory.
Every stage except the last preserves the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import mixing
from riskloom.llm.frames import ROW, passthrough_struct
from riskloom.llm.jaccard_join import drop_near_duplicates
from riskloom.llm.packing import pack_documents
from riskloom.llm.quality import drop_low_quality
from riskloom.llm.queries import read_documents
from riskloom.llm.secret_scan import BlobLedger
from riskloom.runtime import new_scratch_path
from riskloom.sources import files

# Config key for the secret scan ledger directory, which enables incremental scans. If unset, each run starts fresh.
LEDGER_FOLDER = "spark.riskloom.secretLedger"


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or atypical for their language."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` for documents whose text changed."""
    ledger = BlobLedger(
        spark, spark.conf.get(LEDGER_FOLDER, None) or new_scratch_path(spark, "ledger")
    )
    redacted_df = ledger.redact(docs.select(passthrough_struct(docs), "text"))
    doc, text = F.col(ROW), F.col("text")
    updated_doc = doc.withField("text", text).withField(
        "n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)
    )
    return redacted_df.select(
        F.inline(F.array(F.when(text != doc["text"], updated_doc).otherwise(doc)))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the corpus by word count, without replacement, rebalancing sources, languages and topics."""
    feature_cols = [
        mixing.keyword_topic().alias("topic"),
        mixing.word_count().alias("n_tokens"),
    ]
    features_df = docs.select(
        passthrough_struct(docs), "doc_id", "source", "lang", *feature_cols
    )
    return mixing.sample_documents(features_df, mixing.calibrate(features_df)).select(
        f"{ROW}.*"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks into 2,048-token sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("secret_scans", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks.

    Each stage writes a Parquet table named after it under ``output``, by default a new shared directory.
    Pass the directory of an interrupted run to resume after its completed stages. Existing output is
    never overwritten: a rerun stage writes next to its previous attempt, as ``<name>-2`` and so on.
    """
    output = output or new_scratch_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    resuming = True
    for name, stage in STAGES:
        latest_path, next_path = _get_attempt_paths(spark, f"{output}/{name}")
        resuming = resuming and files.is_committed(spark, latest_path)
        if not resuming:
            stage(spark, docs, sf_dir).write.parquet(next_path)
        docs = spark.read.parquet(latest_path if resuming else next_path)
    return docs


def _get_attempt_paths(spark: SparkSession, path: str) -> tuple[str, str]:
    """Return the paths of a table's latest write attempt (``path`` if there is none) and its next attempt."""
    latest_path, next_path, attempt = path, path, 1
    while files.exists(spark, next_path):
        attempt += 1
        latest_path = next_path
        next_path = f"{path}-{attempt}"
    return latest_path, next_path
