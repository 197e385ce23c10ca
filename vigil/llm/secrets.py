"""Secret scanning with corpus-wide ownership counts, in DataFrame functions only.

Three kinds of candidates are found by pattern in every whole text: assignments
to a password-like name, access key ids and long hexadecimal strings. Each
candidate value is then counted over the corpus: in how many repositories and
for how many owners it appears. A value that many owners hold, or that lies in very
many repositories of few, is an example that was copied around; one that is seldom
seen and looks random is reported once more as ``live``.

Positions come from the pieces between the matches, counted in code points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.session import materialize

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
#: Kinds in the order in which spans with one start are listed.
KINDS = ["assign", "access", "hex", "live"]
#: Characters of the shortest assigned value.
LEAST_VALUE = 8
#: Owners, or repositories of any owners, from which on a value counts as an example.
EXAMPLE_OWNERS, EXAMPLE_REPOSITORIES = 3, 50
#: Characters that a live-looking value has at least.
LEAST_LIVE = 12

_SPAN = "struct<start:bigint,kind:int,end:bigint,value_start:bigint,value:string>"


def _spans(text: Column, may: Column, pattern: str, kind: int, value_group: int = 0) -> Column:
    """All matches of ``pattern`` with their positions; ``may`` is a cheap test that no text with a match fails."""
    none = F.array().cast(f"array<{_SPAN}>")
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group))
    parts = F.split(text, pattern, -1)
    begin = F.struct(F.lit(0).cast("long").alias("at"), none.alias("found"))

    def step(acc: Column, x: Column) -> Column:
        start = acc["at"] + F.length(x["part"])
        end = start + F.length(x["hit"])
        # the value is the end of its match
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"),
                        (end - F.length(x["value"])).alias("value_start"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(acc["found"], F.array(span)).alias("found"))

    rows = F.filter(F.arrays_zip(parts.alias("part"), hits.alias("hit"), values.alias("value")), lambda x: x["hit"].isNotNull())
    return F.when(may, F.aggregate(rows, begin, step, lambda acc: acc["found"])).otherwise(none)


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source",
               repository_col: str = "doc_id") -> DataFrame:
    """``row, doc_id, owner, repository, found`` for every row; a null text is empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lower = F.lower(text)
    named = F.contains(lower, F.lit("passw")) | F.contains(lower, F.lit("secret")) | F.contains(lower, F.lit("token")) | F.contains(lower, F.lit("api"))
    assigned = F.filter(_spans(text, named, ASSIGN, 0, 2), lambda s: F.length(s["value"]) >= LEAST_VALUE)
    access = _spans(text, F.contains(text, F.lit("AKIA")), ACCESS, 1)
    hexes = _spans(text, F.rlike(text, F.lit("[0-9a-f]{32}")), HEX, 2)
    return docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), F.col(owner_col).alias("owner"),
                       F.col(repository_col).alias("repository"), F.concat(assigned, access, hexes).alias("found"))


def ownership(found: DataFrame) -> DataFrame:
    """``value_hash, owners, repositories`` over the whole corpus; every count is combined before its shuffle."""
    places = found.select("owner", "repository", F.explode("found").alias("span")).select(
        F.sha2("span.value", 256).alias("value_hash"), "owner", "repository").distinct()
    return (places.groupBy("value_hash", "owner").agg(F.count("*").alias("repositories"))
            .groupBy("value_hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")))


def _listed(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")


def _only(kind: int):
    return lambda k: F.nullif(k == kind, F.lit(False))


def secret_report(docs: DataFrame, **columns: str) -> DataFrame:
    """One row per document with its candidates and which of them look live.

    Returns ``doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_live, n_example``. ``spans`` lists
    ``kind:start:end`` by start and kind; ``base_sha256`` digests the same list without the ``live`` spans. Documents
    without candidates have zeros and an empty list. Repeated rows are reported each.
    """
    found = materialize(candidates(docs, **columns), "secret-candidates")
    with_any = found.where(F.size("found") > 0)
    widely = (F.col("owners") >= EXAMPLE_OWNERS) | (F.col("repositories") >= EXAMPLE_REPOSITORIES)
    examples = materialize(ownership(with_any).where(widely).select("value_hash", F.lit(True).alias("is_example")), "copied-values")
    spans = (with_any.select("row", F.explode("found").alias("span")).withColumn("value_hash", F.sha2("span.value", 256))
             .join(examples, "value_hash", "left")
             .select("row", F.col("span.start").alias("start"), F.col("span.kind").alias("kind"), F.col("span.end").alias("end"),
                     F.col("span.value_start").alias("value_start"), F.coalesce("is_example", F.lit(False)).alias("is_example"),
                     (F.rlike("span.value", F.lit("[0-9]")) & F.rlike("span.value", F.lit("[A-Za-z]")) & (F.length("span.value") >= LEAST_LIVE)).alias("random")))
    judged = spans.groupBy("row").agg(F.collect_list(F.struct(
        "start", "kind", "end", "value_start", "is_example", "random")).alias("judged"))
    out = found.where(F.size("found") == 0).select("doc_id", F.array().cast(
        "array<struct<start:bigint,kind:int,end:bigint,value_start:bigint,is_example:boolean,random:boolean>>").alias("judged"))
    out = out.unionByName(with_any.select("row", "doc_id").join(judged, "row").select("doc_id", "judged"))

    def short(s: Column) -> Column:
        return F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))

    live = F.filter("judged", lambda s: s["random"] & ~s["is_example"])
    marks = F.array_distinct(F.transform(live, lambda s: F.struct(s["value_start"].alias("start"), F.lit(3).alias("kind"), s["end"].alias("end"))))
    out = out.select("doc_id", F.transform("judged", short).alias("base"), marks.alias("live"),
                     F.size(F.filter("judged", lambda s: s["is_example"])).cast("long").alias("n_example"))
    kinds = F.col("base.kind")
    count = [F.size(F.array_compact(F.transform(kinds, _only(k)))).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS[:3])]
    return out.select("doc_id", *count, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                      _listed(F.concat("base", "live")).alias("spans"), F.size("live").cast("long").alias("n_live"), "n_example")
