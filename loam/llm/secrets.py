"""Secrets in every version of every file, scanned once per distinct content.

A ledger names each content (blob) by its SHA-256 and records, for each version of the
rules, what was found in it.  A run scans only the contents that the ledger lacks for the
current rules, adds them to it, and joins the findings back to all paths that hold them.
"""

from __future__ import annotations

import hashlib
import json
import re
import sys
from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from loam.llm.store import new_path

# Ship this module's code with each task, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Rule(NamedTuple):
    """A kind of secret: its pattern, the group that holds the value, and the shortest value that counts."""

    kind: str
    pattern: str
    group: int
    shortest: int


RULES = (
    Rule("assign", r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)

FINDINGS = "array<struct<kind:string,start:int,end:int>>"


def scan(rules: tuple[Rule, ...] = RULES) -> Callable[[pa.Array], pa.Array]:
    """Function from texts to findings, ordered by start, then by the order of the rules."""
    compiled = [(i, re.compile(r.pattern), r) for i, r in enumerate(rules)]

    def run(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            found = [
                (m.start(), i, m.end())
                for i, pattern, rule in compiled
                for m in pattern.finditer(text or "")
                if m.end(rule.group) - m.start(rule.group) >= rule.shortest
            ]
            out.append([{"kind": rules[i].kind, "start": a, "end": b} for a, i, b in sorted(found)])
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        return pa.array(out, pa.list_(kind))

    return run


def rules_version(rules: tuple[Rule, ...]) -> str:
    """Name of these rules in a ledger: a hash, so changed rules never take the findings of others for theirs."""
    return hashlib.sha256(json.dumps(rules).encode()).hexdigest()


def read_ledger(spark: SparkSession, ledger: str, version: str) -> DataFrame:
    """Contents already scanned by this version of the rules; none if there is no ledger yet."""
    schema = f"blob string, rules string, findings {FINDINGS}"
    try:
        return spark.read.schema(schema).parquet(ledger).where(F.col("rules") == version)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def scan_versions(versions: DataFrame, path: str, text: str, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every row's ``path`` with the content it holds (``blob``) and the secrets in it (``findings``).

    Spans count code points, ``end`` is exclusive.  NULL texts count as empty; repeated rows and
    NULL paths come back as they are.  Contents new to the ledger are scanned once each and added.
    """
    spark, version = versions.sparkSession, rules_version(rules)
    rows = versions.select(F.col(path).alias("path"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("blob", F.sha2("text", 256))
    # Copies of one content are combined before they are shuffled.
    distinct = rows.groupBy("blob").agg(F.min("path").alias("path"))
    unseen = distinct.join(read_ledger(spark, ledger, version).select("blob"), "blob", "left_anti")
    first = rows.alias("r").join(
        unseen.alias("u"), (F.col("r.path").eqNullSafe(F.col("u.path"))) & (F.col("r.blob") == F.col("u.blob")), "left_semi"
    )
    found = first.select("blob", F.lit(version).alias("rules"), F.arrow_udf(scan(rules), FINDINGS)(F.col("text")).alias("findings"))
    found.dropDuplicates(["blob"]).write.mode("append").parquet(ledger)
    # Two runs at once may both have added a content.
    known = read_ledger(spark, ledger, version).select("blob", "findings").dropDuplicates(["blob"])
    return rows.select("path", "blob").join(known, "blob").select(F.col("path").alias(path), "blob", "findings")


def listed(findings: Column) -> Column:
    """Findings as text: kind:start:end, comma-joined."""
    return F.concat_ws(",", F.transform(findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])))


def document_secrets(spark: SparkSession, sf_dir: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document: how many of each kind, and where; by default with a ledger of its own."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = scan_versions(docs, "doc_id", "text", ledger or new_path(spark, "secret-ledger"))
    count = lambda kind: F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(r.kind).alias(f"n_{r.kind}") for r in RULES],
        F.sha2(listed(F.col("findings")), 256).alias("base_sha256"),
        listed(F.col("findings")).alias("spans"),
    )
