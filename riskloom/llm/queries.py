"""Predefined queries built on the corpus operators. Each takes a SparkSession and a directory of input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import mixing, quality, sharding
from riskloom.llm.frames import checkpoint_with_stats, text_or_empty
from riskloom.llm.jaccard_join import jaccard_join
from riskloom.llm.language_model import fit_language_model, score_documents
from riskloom.llm.packing import pack_documents
from riskloom.llm.secret_scan import BASE_RULES, BlobLedger
from riskloom.llm.url_filter import (
    RULE_SCHEMA,
    SEED_WORDS,
    fit_url_classifier,
    classify_urls,
)
from riskloom.llm.url_words import learn_lexicon
from riskloom.runtime import new_scratch_path, create_small_dataframe
from riskloom.sources.tables import repartition_if_unsplittable

SHARDS = 40
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_unsplittable(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and link count at a 0.75 Jaccard threshold on five-word shingles."""
    return jaccard_join(read_documents(spark, data_dir))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets using a new ledger.

    ``spans`` lists all findings as kind:start:end. The counts and ``base_sha256`` cover the base rules only.
    """
    scanned = BlobLedger(spark, new_scratch_path(spark, "ledger")).scan(
        read_documents(spark, data_dir)
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distances from its language's reference, and pass/fail flags."""
    return quality.evaluate_quality(read_documents(spark, data_dir)).select(
        "doc_id", *quality.OUTPUTS
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on the corpus with one seventh held out."""
    docs = read_documents(spark, data_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = fit_language_model(docs, held_out=is_held_out)
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 40 shards of nearly equal byte size.

    Ranges are recomputed when the shard count changes, so ``grown_shard`` is always null.
    """
    doc_metadata = read_documents(spark, data_dir).select(
        "doc_id",
        sharding.record_size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        sharding.content_key().alias("key"),
    )
    assigned = sharding.assign_shards(
        doc_metadata, SHARDS, F.col("size"), F.col("key"), F.col("doc_id")
    )
    return assigned.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the corpus down to half its word count, with a more uniform mix of sources, languages and topics."""
    derived_columns = {"topic": mixing.keyword_topic(), "n_tokens": mixing.word_count()}
    docs = read_documents(spark, data_dir)
    doc_metadata = checkpoint_with_stats(
        docs.withColumns(derived_columns).select(
            "doc_id", "source", "lang", *derived_columns
        )
    ).frame
    return mixing.sample_documents(doc_metadata, mixing.calibrate(doc_metadata))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, using a lexicon learned from the page text."""
    pages = repartition_if_unsplittable(
        spark.read.parquet(f"{data_dir}/pages.parquet"), "page_id"
    )
    lexicon = learn_lexicon(
        pages.select(F.regexp_replace("html", "<[^<>]*>", " ").alias("text")),
        added=SEED_WORDS,
    )
    urls = pages.select("page_id", "url")
    return classify_urls(
        urls,
        fit_url_classifier(urls, lexicon),
        create_small_dataframe(spark, URL_RULES, RULE_SCHEMA),
    ).drop("url")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's sequence and offset."""
    return pack_documents(read_documents(spark, data_dir))
