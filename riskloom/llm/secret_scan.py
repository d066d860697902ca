"""Incrementally scan all versions of all files for secrets, once per distinct content and rule.

Texts are content-addressed by SHA-256, and a rule's version is a hash of its definition. The ledger records
the scanned (blob, rule version) pairs and their findings. All logic is written as Spark SQL expressions.
"""

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.expressions import array_literal
from riskloom.llm.frames import (
    ROW,
    passthrough_struct,
    low_footprint_conf,
    let,
    skew_join,
    checkpoint_with_stats,
    text_or_empty,
)
from riskloom.runtime import CheckpointedFrame, create_small_dataframe
from riskloom.sources import files

_FINDINGS_TYPE = "array<struct<start: long, rule: long, kind: string, end: long, secret_start: long>>"
_LEDGER_SCHEMA = f"blob_id binary, rules array<long>, findings {_FINDINGS_TYPE}"


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that finds leftmost, non-overlapping matches of a Java regular expression.

    The pattern must not produce empty matches. The secret is capture group ``secret_group``, which must
    end the match. Secrets shorter than ``min_length`` are dropped. Texts without the literal ``marker``
    are skipped.
    """

    kind: str
    pattern: str
    marker: str = ""
    secret_group: int = 0
    min_length: int = 1

    @property
    def version(self) -> int:
        return int.from_bytes(
            hashlib.sha256(repr(astuple(self)).encode()).digest()[:8], signed=True
        )


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        secret_group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}", "AKIA"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
# The base rules plus other publicly documented credential formats.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----\s+([A-Za-z0-9+/=\r\n]+)",
        "PRIVATE KEY",
        1,
        32,
    ),
    SecretRule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}", "_"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}", "xox"),
    SecretRule(
        "web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}", ".eyJ"
    ),
    SecretRule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", "://", 1, 3),
)


class BlobLedger:
    """An append-only scan ledger under ``path``. Each scan adds one partition; uncommitted ones are ignored."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ):
        self._spark = spark
        self._path = path
        self._rules = tuple(dict.fromkeys(rules))
        self._versions = array_literal((rule.version for rule in self._rules), "long")

    def entries(self) -> DataFrame:
        """Return one row per blob scan: ``blob_id``, the versions of the ``rules`` applied, and their ``findings``."""
        scan_dirs = [
            f"{self._path}/scan={scan_id}"
            for scan_id in files.list_partition_values(self._spark, self._path, "scan")
        ]
        if committed_dirs := [
            scan_dir
            for scan_dir in scan_dirs
            if files.is_committed(self._spark, scan_dir)
        ]:
            return self._spark.read.schema(_LEDGER_SCHEMA).parquet(*committed_dirs)
        return create_small_dataframe(self._spark, [], _LEDGER_SCHEMA)

    def scan(
        self, file_versions: DataFrame, keys: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Incrementally scan ``file_versions`` and return each row's ``keys``, ``blob_id`` and ``findings``.

        For a version history, the keys might be path and revision. Findings are sorted by ``start`` and then
        by rule; ``start``, ``secret_start`` and the exclusive ``end`` are zero-based code point offsets.

        Null text is treated as the empty blob and has no findings. Texts are never truncated. Keys are only
        passed through, so rows with null or duplicate keys are preserved. Other columns are ignored, and
        empty input returns an empty result.
        """
        blob_refs = checkpoint_with_stats(
            file_versions.select(F.struct(*keys).alias(ROW), _blob_id())
        ).frame
        joined = skew_join(
            blob_refs,
            self._findings(file_versions, blob_refs),
            "blob_id",
            "paths",
            "left",
        )
        return joined.select(
            f"{ROW}.*",
            "blob_id",
            F.coalesce("findings", F.array().cast(_FINDINGS_TYPE)).alias("findings"),
        )

    def redact(self, docs: DataFrame, replacement: str = "[REDACTED]") -> DataFrame:
        """Scan incrementally, as in ``scan``, and return ``docs`` with each secret in ``text`` replaced.

        Overlapping or adjacent secrets are merged into one replacement. All rows and columns are preserved,
        and null text stays null.
        """
        blob_refs = docs.select(passthrough_struct(docs), _blob_id())
        findings = self._findings(docs, blob_refs)
        if findings.fits_broadcast:
            joined = blob_refs.join(findings.for_join(), "blob_id", "left")
        else:
            joined = skew_join(blob_refs, findings, "blob_id", "paths", "left")
        text = F.col(ROW)["text"]
        secrets = F.col("findings")
        redacted = F.when(
            F.size(secrets) > 0, _redact_secrets(text, secrets, replacement)
        ).otherwise(text)
        return joined.select(F.inline(F.array(F.col(ROW).withField("text", redacted))))

    def _findings(
        self, file_versions: DataFrame, blob_refs: DataFrame
    ) -> CheckpointedFrame:
        """Update the ledger, then return the blobs that have findings or multiple ``paths``."""
        blobs = checkpoint_with_stats(
            blob_refs.groupBy("blob_id").agg(F.count("*").alias("paths"))
        )
        self._scan_unseen(file_versions, blobs)

        def with_rule_position(finding: Column) -> Column:
            return finding.withField(
                "rule", F.array_position(self._versions, finding["rule"])
            )

        def drop_stale_and_duplicates(sorted_findings: Column) -> Column:
            """Drop findings from inactive rules and deduplicate those recorded by concurrent jobs."""
            return F.filter(
                sorted_findings,
                lambda finding, index: (finding["rule"] > 0)
                & ~finding.eqNullSafe(F.get(sorted_findings, index - 1)),
            )

        active_findings = let(
            F.sort_array(
                F.transform(F.flatten(F.collect_list("findings")), with_rule_position)
            ),
            drop_stale_and_duplicates,
        )
        blob_findings = (
            self.entries()
            .filter("size(findings) > 0")
            .groupBy("blob_id")
            .agg(active_findings.alias("findings"))
        )
        return checkpoint_with_stats(
            blobs.frame.join(blob_findings, "blob_id", "left").filter(
                "paths > 1 OR size(findings) > 0"
            )
        )

    def _scan_unseen(self, file_versions: DataFrame, blobs: CheckpointedFrame) -> None:
        scanned = (
            self.entries()
            .groupBy("blob_id")
            .agg(F.flatten(F.collect_list("rules")).alias("seen"))
        )
        pending_rules = F.coalesce(
            F.array_except(self._versions, "seen"), self._versions
        ).alias("rules")
        pending = checkpoint_with_stats(
            blobs.frame.join(scanned, "blob_id", "left")
            .select("blob_id", pending_rules)
            .filter("size(rules) > 0")
        )
        if not pending.rows:
            return
        texts = file_versions.select(_blob_id(), text_or_empty().alias("text"))
        if pending.rows < blobs.rows and pending.fits_broadcast:
            texts = texts.join(pending.for_join(), "blob_id", "semi")
        deduplicated = texts.dropDuplicates(["blob_id"]).join(
            pending.frame.hint("merge"), "blob_id"
        )
        with low_footprint_conf(self._spark):
            _scan_blobs(deduplicated, self._rules).write.parquet(
                f"{self._path}/scan={uuid.uuid4().hex}"
            )


def _blob_id() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("blob_id")


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Apply each blob's pending rules and collect the findings.

    Spark's regex extraction returns no offsets, so they are computed as running sums of gap and match lengths.
    """
    matches = blobs.select(
        "blob_id", "rules", F.inline_outer(F.concat(*map(_match_lengths, rules)))
    )
    running_window = (
        Window.partitionBy("blob_id", "rule")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = matches.withColumn(
        "end", F.sum(F.col("gap") + F.col("size")).over(running_window)
    )
    finding = F.expr(
        "struct(`end` - size AS start, rule, kind, `end`, `end` - secret_size AS secret_start)"
    )
    return with_offsets.groupBy("blob_id", "rules").agg(
        F.collect_list(F.when(F.col("counts"), finding)).alias("findings")
    )


def _match_lengths(rule: SecretRule) -> Column:
    """Return the lengths of a rule's matches and their preceding gaps, if the rule is pending for the blob."""
    text, pattern = F.col("text"), F.lit(rule.pattern)

    def measure_match(match: Column, index: Column) -> Column:
        return F.struct(
            F.lit(rule.version).cast("long").alias("rule"),
            F.lit(rule.kind).alias("kind"),
            index.alias("number"),
            F.length(match["gap"]).alias("gap"),
            F.length(match["whole"]).alias("size"),
            F.length(match["secret"]).alias("secret_size"),
            (F.length(match["secret"]) >= rule.min_length).alias("counts"),
        )

    def measure_matches(matches: Column) -> Column:
        secrets = (
            F.regexp_extract_all(text, pattern, rule.secret_group)
            if rule.secret_group
            else matches
        )
        parts = F.arrays_zip(
            F.slice(F.split(text, pattern), 1, F.size(matches)), matches, secrets
        )
        match_structs = parts.cast(
            "array<struct<gap: string, whole: string, secret: string>>"
        )
        return F.when(F.size(matches) > 0, F.transform(match_structs, measure_match))

    should_scan = F.array_contains("rules", rule.version) & text.contains(rule.marker)
    return F.coalesce(
        F.when(
            should_scan, let(F.regexp_extract_all(text, pattern, 0), measure_matches)
        ),
        F.array(),
    )


def _redact_secrets(text: Column, findings: Column, replacement: str) -> Column:
    """Replace the secret spans in ``text``, merging overlapping or adjacent spans.

    With starts and ends sorted independently, text is retained exactly where an end precedes the next start.
    """
    last_index = F.size(findings)
    gap_starts = F.array_prepend(F.sort_array(findings["end"]), F.lit(0).cast("long"))
    gap_ends = F.array_append(
        F.sort_array(findings["secret_start"]), F.length(text).cast("long")
    )
    candidate_gaps = F.zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: F.struct(start.alias("start"), (end - start).alias("size")),
    )
    gaps = F.filter(
        candidate_gaps,
        lambda gap, index: (gap["size"] > 0) | (index == 0) | (index == last_index),
    )

    # UTF-32 is fixed-width, so slicing cost depends on the slice length rather than the text length.
    # Prepend a byte-order mark so that decoding does not strip one that belongs to the text.
    def extract_gap(utf32_bytes: Column, gap: Column) -> Column:
        gap_bytes = F.substring(
            utf32_bytes,
            (4 * gap["start"] + 1).cast("int"),
            (4 * gap["size"]).cast("int"),
        )
        return F.decode(F.concat(F.lit(b"\x00\x00\xfe\xff"), gap_bytes), "UTF-32")

    segments = let(
        F.encode(text, "UTF-32"),
        lambda utf32_bytes: F.transform(
            gaps, lambda gap: extract_gap(utf32_bytes, gap)
        ),
    )
    return F.array_join(segments, replacement)
