"""Incrementally scan all file versions for secrets, applying each rule only once per distinct content."""

import uuid
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ontime.llm.batches import map_texts, find_matching_texts
from ontime.llm.corpus import content_hash, nest_rows, unnest_with_text
from ontime.llm.secret_rules import DEFAULT_RULES, Rule
from ontime.llm.spans import redact_spans
from ontime.operators.joins import join_lookup
from ontime.operators.materialize import Sized, materialize, materialize_parquet
from ontime.operators.selection import deduplicate_by_key
from ontime.sources.folders import Folder
from ontime.sources.tables import create_local_dataframe
from ontime.sources.workspace import new_scratch_path

_SCAN_RESULT_SCHEMA = "rule_versions array<string>, findings array<struct<rule_version string, start long, end long>>"
_LEDGER_ENTRY_SCHEMA = f"blob binary, {_SCAN_RESULT_SCHEMA}"


class SecretLedger:
    """A persistent record of the rule versions applied to each blob and their findings.

    A blob is a text addressed by its SHA-256 hash; null text maps to the empty blob. The ledger stores hashes
    and offsets, never secrets. Each update appends a folder that is only read once marked complete, so an
    interrupted update is safe to retry. Without a ``location``, the ledger lasts only for this Spark application.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        rules: Sequence[Rule] = DEFAULT_RULES,
    ):
        self._spark = spark
        self._folder = Folder(
            spark, location or new_scratch_path(spark, "secret-ledger")
        )
        self._rules = tuple(dict.fromkeys(rules))

    def scan(
        self, versions: DataFrame, path_columns: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return a ``path`` struct, the ``blob`` hash and the ``findings`` for each row of ``versions``.

        For a commit history, ``path_columns`` might be repository, commit and file name. Findings have a
        ``kind`` and ``start`` and ``end`` offsets in code points, and are sorted by start, then by rule order.
        Duplicate rows and rows with null paths each get their own output row.
        Long texts are not truncated, other columns are not read, and empty input returns no rows.
        """
        paths = self._update(versions, path_columns)
        with_findings = join_lookup(paths, self._findings(), ["blob"])
        return with_findings.select(
            "path", "blob", F.coalesce("findings", F.array()).alias("findings")
        )

    def redact(
        self, versions: DataFrame, path_columns: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return all rows with each finding replaced by a placeholder such as ``[ACCESS]``. Null texts stay null."""
        self._update(versions, path_columns)
        with_findings = join_lookup(
            nest_rows(versions, content_hash().alias("blob")),
            self._findings(),
            ["blob"],
        )
        return unnest_with_text(
            with_findings, redact_spans(F.col("row.text"), F.col("findings"))
        )

    def entries(self) -> DataFrame:
        """Return one row per blob and update: ``blob``, the applied ``rule_versions`` and their ``findings``."""
        update_dirs = [
            (self._folder / name).location
            for name in self._folder.complete_subfolders()
        ]
        return (
            self._spark.read.schema(_LEDGER_ENTRY_SCHEMA).parquet(*update_dirs)
            if update_dirs
            else create_local_dataframe(self._spark, [], _LEDGER_ENTRY_SCHEMA)
        )

    def _update(self, versions: DataFrame, path_columns: Sequence[str]) -> DataFrame:
        """Scan and record new (blob, rule version) pairs, reading each blob from one path. Return all paths."""
        hashed = versions.select(
            F.struct(*path_columns).alias("path"), content_hash().alias("blob"), "text"
        )
        paths = materialize_parquet(hashed.drop("text"), "paths")
        path_hash = F.xxhash64("path")
        blobs = paths.groupBy("blob").agg(F.min(path_hash).alias("reader"))
        applied_versions = F.array_intersect(
            self._rule_versions(), F.flatten(F.collect_list("rule_versions"))
        )
        seen = self.entries().groupBy("blob").agg(applied_versions.alias("seen"))
        needs_scan = F.isnull("seen") | (F.size("seen") < len(self._rules))
        pending = materialize(
            blobs.join(seen, "blob", "left")
            .where(needs_scan)
            .withColumn("seen", F.concat_ws(" ", "seen"))
        )
        if pending.rows:
            texts = join_lookup(
                hashed.withColumn("reader", path_hash),
                pending,
                ["blob", "reader"],
                "inner",
            )
            scan_batch = partial(_apply_pending_rules, self._rules)
            scanned = map_texts(
                texts.select("blob", "seen", "text"),
                scan_batch,
                _SCAN_RESULT_SCHEMA,
                inputs=["seen"],
            )
            update_dir = self._folder / f"update-{uuid.uuid4().hex}"
            deduplicate_by_key(scanned.drop("seen"), "blob").write.parquet(
                update_dir.location
            )
            update_dir.mark_complete()
        return paths

    def _findings(self) -> Sized:
        """Return the current rules' findings per blob, omitting blobs that have none."""
        rule_position = F.array_position(
            self._rule_versions(), F.col("rule_version")
        ).cast("int")
        current_findings = (
            self.entries().select("blob", F.inline("findings")).where(rule_position > 0)
        )
        sorted_findings = F.array_sort(
            F.collect_set(F.struct("start", rule_position.alias("rule"), "end"))
        )

        def resolve_kind(finding: Column) -> Column:
            kind = F.element_at(
                F.lit([rule.kind for rule in self._rules]), finding.rule
            )
            return F.struct(
                kind.alias("kind"),
                finding.start.alias("start"),
                finding.end.alias("end"),
            )

        return materialize(
            current_findings.groupBy("blob").agg(
                F.transform(sorted_findings, resolve_kind).alias("findings")
            )
        )

    def _rule_versions(self) -> Column:
        return F.lit([rule.version for rule in self._rules])


def _apply_pending_rules(
    rules: Sequence[Rule], texts: pa.Array, seen: pa.Array
) -> list:
    """Apply each blob's pending rules. Blobs with the same scan history are prefiltered in one regex pass."""
    applied_versions = {}
    findings = [[] for _ in range(len(texts))]
    for seen_versions in seen.unique().to_pylist():
        pending = [rule for rule in rules if rule.version not in seen_versions.split()]
        applied_versions[seen_versions] = [rule.version for rule in pending]
        row_indices = pc.indices_nonzero(pc.equal(seen, seen_versions)).to_pylist()
        for index, text in find_matching_texts(
            texts.take(row_indices), "|".join(f"(?:{rule.pattern})" for rule in pending)
        ):
            findings[row_indices[index]] = [
                (rule.version, *span) for rule in pending for span in rule.spans(text)
            ]
    return [
        [applied_versions[seen_versions] for seen_versions in seen.to_pylist()],
        findings,
    ]
