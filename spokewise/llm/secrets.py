"""Find credentials in text, and tell live-looking ones from copied examples by who has them.

Three patterns give the base spans: assignments to a name such as ``password``, access key
ids, and long hexadecimal runs. Long runs that mix capitals, small letters and digits are
further candidates. All candidate values are counted over the whole corpus by the distinct
owners and repositories that hold them: an example key from some manual turns up under many
owners, a real credential under one or, where a document was copied, a few. Further candidates
become spans of kind ``owned`` unless they are such examples.

Defined results: a null text counts as empty; a null owner is an owner of its own; repeated
rows each get their own result; other columns pass through untouched in ``row``.
"""

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.stored import limit_batches
from spokewise.workspace import ensure_checkpoint_dir

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
MIXED = re.compile(r"[A-Za-z0-9+/_-]{24,}")
KINDS = ("assign", "access", "hex", "owned")
# A value under at least this many owners is taken for a copied example.
EXAMPLE_OWNERS = 3
CANDIDATE = "array<struct<kind:int,start:int,end:int,value:string>>"


def find_candidates(text: str) -> list[tuple[int, int, int, str]]:
    """Candidates of a text as (index in KINDS, start, end, value), by start, then kind."""
    found = []
    small = text.lower()
    if any(word in small for word in ASSIGN_WORDS):
        found += [(0, m.start(), m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(1, m.start(), m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(2, m.start(), m.end(), m[0]) for m in HEX.finditer(text)]
    taken = [(start, end) for _, start, end, _ in found]
    for m in MIXED.finditer(text):
        value = m[0]
        if any(c.isdigit() for c in value) and value.lower() != value != value.upper():
            if not any(start < m.end() and m.start() < end for start, end in taken):
                found.append((3, m.start(), m.end(), value))
    return sorted(found, key=lambda c: (c[1], c[0]))


def _scan(batches):
    for batch in batches:
        texts = batch.column("text").to_pylist()
        found = [[dict(zip(("kind", "start", "end", "value"), c)) for c in find_candidates(t)] if t else [] for t in texts]
        kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string())]))
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(found, kind)], ["row", "found"])


def _joined(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas in their given order."""
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(found, lambda c: F.concat_ws(":", names[c.kind], c.start, c.end)), ",")


def scan_secrets(docs: DataFrame, owner: Column, repository: Column) -> DataFrame:
    """Find credentials in ``text`` and judge them by how many owners and repositories hold each.

    Returns, for every row, ``row`` (its other columns), ``base`` and ``spans`` (candidates
    with kind, start and end in code points), ``live`` (spans whose value one owner has) and
    ``examples`` (spans whose value many owners have).
    """
    ensure_checkpoint_dir(docs.sparkSession)
    limit_batches(docs.sparkSession)
    rest = [c for c in docs.columns if c != "text"]
    rows = docs.select(
        F.struct(F.struct(*rest).alias("own"), owner.alias("owner"), repository.alias("repository")).alias("row"), "text"
    )
    kind = rows.schema["row"].dataType.simpleString()
    scanned = rows.mapInArrow(_scan, f"row {kind}, found {CANDIDATE}")
    scanned = scanned.withColumn("row_id", F.monotonically_increasing_id()).checkpoint()

    candidates = scanned.select("row_id", "row.owner", "row.repository", F.explode("found").alias("c"))
    candidates = candidates.withColumn("value", F.xxhash64("c.value"))
    # Distinct holders first, so that a value copied a million times is a few rows when it is counted.
    held = candidates.groupBy("value", "owner", "repository").agg(F.lit(1).alias("one"))
    held = held.groupBy("value", "owner").agg(F.count("one").alias("repositories"))
    held = held.groupBy("value").agg(F.count("repositories").alias("owners"), F.sum("repositories").alias("repositories"))
    judged = (
        candidates.join(held, "value")
        .where((F.col("c.kind") < 3) | (F.col("owners") < EXAMPLE_OWNERS))
        .groupBy("row_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("c.start", "c.kind", "c.end"))).alias("spans"),
            F.count_if(F.col("owners") == 1).alias("live"),
            F.count_if(F.col("owners") >= EXAMPLE_OWNERS).alias("examples"),
        )
    )
    return scanned.join(judged, "row_id", "left").select(
        F.col("row.own").alias("row"),
        F.filter("found", lambda c: c.kind < 3).alias("base"),
        F.coalesce("spans", F.array().cast("array<struct<start:int,kind:int,end:int>>")).alias("spans"),
        F.coalesce("live", F.lit(0)).alias("live"),
        F.coalesce("examples", F.lit(0)).alias("examples"),
    )


def scan_secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials of every document: counts by kind, a digest of the base spans, and all spans.

    A document's source stands for the owner, the document itself for the repository.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "text")
    found = scan_secrets(docs, F.col("source"), F.col("doc_id"))
    count = lambda kind: F.size(F.filter("base", lambda c: c.kind == kind)).cast("bigint")
    return found.select(
        "row.doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(_joined(F.col("base")), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"),
        F.col("live").alias("n_live"),
        F.col("examples").alias("n_examples"),
    )
