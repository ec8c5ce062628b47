"""Incremental secret scanning over every version of every path, using only Spark built-in functions.

A version's content is a *blob*, identified by its SHA-256. The ledger records which rule versions have scanned each
blob, along with their findings. A run deduplicates blobs across paths, scans only the missing (blob, rule version)
pairs, and joins the findings back to all paths. Editing a rule changes its version, so only that rule is rerun.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.balancing import join_salted, repartition_if_small
from tierline.functions.sql import array, literal, struct
from tierline.llm.corpus import join_texts, materialise, sanitised_text
from tierline.settings import fingerprint
from tierline.sources import storage

_FINDING_DDL = "struct<rule_version: string, start: bigint, end: bigint>"
_LEDGER_DDL = (
    f"blob string, rule_versions array<string>, findings array<{_FINDING_DDL}>"
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that reports the leftmost, non-overlapping, non-empty matches of the Java regex ``pattern``.

    A match counts only if capture group ``group`` has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        return (
            f"{self.kind}@{fingerprint(self.pattern, self.group, self.min_length)[:10]}"
        )

    def steps(self) -> str:
        """Build SQL listing the preceding ``gap`` and ``size`` of each match in ``text``. Running sums give offsets."""
        pattern = literal(self.pattern)
        version = literal(self.version)
        gaps, sizes, group_sizes = (
            f"transform({array_expr}, part -> length(part))"
            for array_expr in (
                f"split(text, {pattern})",
                f"regexp_extract_all(text, {pattern}, 0)",
                f"regexp_extract_all(text, {pattern}, {self.group})",
            )
        )
        step = struct(
            rule_version=version,
            at="at",
            gap="m.`0`",
            size="m.`1`",
            passes=f"m.`2` >= {self.min_length}",
        )
        steps = (
            f"transform(arrays_zip({gaps}, {sizes}, {group_sizes}), (m, at) -> {step})"
        )
        return f"if(array_contains(rule_versions, {version}) AND text RLIKE {pattern}, {steps}, array())"


# Credential assignments, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
# The base rules plus the published formats of PEM keys, vendor tokens, signed JWTs and passwords in URLs.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN ([A-Z ]{0,20})PRIVATE KEY-----(?:[^-]*+-----END \1PRIVATE KEY-----)?",
    ),
    SecretRule(
        "vendor_token", r"(?=[gxs])(?:gh[pousr]_|xox[abprs]-|sk_live_)[A-Za-z0-9-]{20,}"
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s/@]{3,}+@"),
)


def _blob_hash() -> Column:
    return F.sha2(sanitised_text(), 256).alias("blob")


class SecretLedger:
    """Scan history stored as an append-only Parquet table in ``folder``. It holds offsets, never secret values.

    Each entry is self-contained, so the ledger stays consistent after an interrupted or repeated run.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: Sequence[SecretRule] = RULES
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.rules = rules
        self._versions = array(literal(rule.version) for rule in rules)
        storage.make_dir(spark, folder)

    @classmethod
    def fresh(
        cls, spark: SparkSession, rules: Sequence[SecretRule] = RULES
    ) -> SecretLedger:
        """Create an empty temporary ledger that lasts for the lifetime of the Spark application."""
        return cls(spark, storage.create_temp_dir(spark, "ledger"), rules)

    def entries(self) -> DataFrame:
        """Return one row per scan of a ``blob``, with the ``rule_versions`` applied and their ``findings``."""
        return self.spark.read.schema(_LEDGER_DDL).parquet(self.folder)

    def scan(self, versions: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Update the ledger and return each row's ``keys`` (e.g. path and revision), ``blob`` and ``secrets``.

        Secrets are (kind, start, end) structs with code point offsets (end exclusive), sorted by start and then by rule
        order. Matches from different rules may overlap. Null text is treated as the empty blob; keys may be null or
        duplicated.
        """
        keyed = repartition_if_small(
            versions.select(F.struct(*keys).alias("place"), "text")
        )
        hashed = keyed.select("place", _blob_hash(), sanitised_text().alias("text"))
        blob_refs = materialise(hashed.drop("text"))
        self._scan_unseen(hashed, blob_refs)

        rank = f"int(array_position({self._versions}, found.rule_version))"
        current_findings = (
            self.entries()
            .selectExpr("blob", "explode(findings) AS found")
            .filter(f"{rank} > 0")
        )
        ordered = (
            f"array_sort(collect_set(struct(found.start, {rank} AS rank, found.end)))"
        )
        kind = (
            f"element_at({array(literal(rule.kind) for rule in self.rules)}, it.rank)"
        )
        secrets = f"transform({ordered}, it -> {struct(kind=kind, start='it.start', end='it.end')}) AS secrets"
        secrets_by_blob = materialise(
            current_findings.groupBy("blob").agg(F.expr(secrets))
        )
        joined = join_salted(blob_refs, secrets_by_blob, ["blob"], "left", bulky=True)
        return joined.selectExpr(
            "place.*", "blob", "coalesce(secrets, array()) AS secrets"
        )

    def _scan_unseen(self, hashed: DataFrame, blob_refs: DataFrame) -> None:
        seen = (
            self.entries()
            .groupBy("blob")
            .agg(F.expr("flatten(collect_set(rule_versions)) AS seen"))
        )
        blobs = (
            blob_refs.groupBy("blob")
            .agg(F.min(F.xxhash64("place")).alias("reader"))
            .join(seen, "blob", "left")
        )
        missing_rules = (
            f"array_except({self._versions}, coalesce(seen, array())) AS rule_versions"
        )
        unseen = materialise(
            blobs.selectExpr("blob", "reader", missing_rules).filter(
                "size(rule_versions) > 0"
            )
        )
        if not unseen.isEmpty():
            # Adding the location hash to the join key avoids skew on common blobs and selects one location per blob.
            texts = join_texts(
                hashed.withColumn("reader", F.xxhash64("place")),
                unseen,
                ["blob", "reader"],
            )
            steps = f"concat({', '.join(rule.steps() for rule in self.rules)}) AS steps"
            scanned = texts.selectExpr("blob", "rule_versions", steps).dropDuplicates(
                ["blob"]
            )
            end = "sum(gap + size) OVER (PARTITION BY blob, rule_version ORDER BY at ROWS UNBOUNDED PRECEDING) AS end"
            matches = scanned.selectExpr(
                "blob", "rule_versions", "inline_outer(steps)"
            ).selectExpr("*", end)
            finding = struct(rule_version="rule_version", start="end - size", end="end")
            findings = F.expr(
                f"collect_list({finding}) FILTER (WHERE passes) AS findings"
            )
            matches.groupBy("blob", "rule_versions").agg(findings).write.parquet(
                self.folder, mode="append"
            )
        storage.release_scratch_tables(unseen)


def _redaction_expr(mask: str) -> str:
    """Build SQL that replaces each run of overlapping or adjacent ``secrets`` in ``text`` with ``mask``.

    Starts and ends are sorted independently. The text from each end to the next start is kept if that start is later.
    """
    starts = "concat(array_sort(secrets.start), array(size(chars) + 1L))"
    ends = "concat(array(-1L), array_sort(secrets.end))"
    gaps = f"filter(zip_with({ends}, {starts}, (low, high) -> struct(low, high)), gap -> gap.low < gap.high)"
    gap_text = "array_join(slice(chars, int(greatest(gap.low, 0)) + 1, int(gap.high - greatest(gap.low, 0))), '')"
    redacted = f"array_join(transform({gaps}, gap -> {gap_text}), {literal(mask)})"
    return f"transform(array(split(text, '')), chars -> {redacted})[0]"


def redact_secrets(
    docs: DataFrame,
    ledger: SecretLedger,
    mask: str = "[REDACTED]",
    length_column: str | None = None,
) -> DataFrame:
    """Mask each secret in ``text``, preserving all rows and columns of ``docs``. Rows without secrets are unchanged.

    If ``length_column`` exists in ``docs``, it is updated to the new length of each masked text.
    """
    flagged = materialise(
        ledger.scan(docs).filter("size(secrets) > 0").dropDuplicates(["doc_id", "blob"])
    )
    n_secrets = flagged.selectExpr("coalesce(sum(size(secrets)), 0)").first()[0]
    by_key = flagged.selectExpr("struct(doc_id, blob) AS key", "secrets")
    keyed = docs.select(
        F.struct("doc_id", _blob_hash()).alias("key"), F.struct("*").alias("row")
    )
    joined = join_texts(keyed, by_key, ["key"], "left", n_secrets).withColumn(
        "text", F.make_valid_utf8("row.text")
    )
    masked = joined.selectExpr(
        "row", f"if(secrets IS NULL, NULL, {_redaction_expr(mask)}) AS masked"
    )
    row = F.col("row").withField("text", F.coalesce("masked", "row.text"))
    if length_column in docs.columns:
        length = F.length("masked").cast(docs.schema[length_column].dataType)
        row = row.withField(
            length_column, F.coalesce(length, F.col("row")[length_column])
        )
    return masked.select(row.alias("row")).select("row.*")
