"""Secrets in texts, with multipart credentials linked by place.

Three strong forms are always reported: assignments to a secret's name, access
identifiers and long hexadecimal runs.  Weak forms (bare key-like strings and
endpoints) are reported only where complementary parts stand together: they
are joined by intervals with the access identifiers of their text, a key when
an identifier lies within ``SCOPE`` characters, and an endpoint when that
identifier also has a key or an assignment in its scope.

None of the forms spans a line, and every step is a native expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.session import cut_lineage

ASSIGN = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
          r"""([A-Za-z0-9+/_.=-]+)""")
ASSIGN_LEAST = 12
ACCESS = "AKIA[A-Z0-9]{14,}"
HEX = "[0-9a-f]{16,}"
KEY = r"(?<![A-Za-z0-9/+=])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=])"
ENDPOINT = r"""https?://[^\s"'<>]+"""
#: Kinds in the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "key", "endpoint"]
BASE = KINDS[:3]
SCOPE = 256


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """Array of matches: their number in the text, the gap before them, length, and whether they count.

    A text without a match costs one search; only others are split.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(2)) if kind == "assign" else found
    least = ASSIGN_LEAST if kind == "assign" else 1
    gaps = F.split(text, pattern, -1)
    each = F.transform(
        F.arrays_zip(found.alias("hit"), value.alias("value"), F.slice(gaps, 1, F.size(found)).alias("gap")),
        lambda m, i: F.struct(
            F.lit(KINDS.index(kind)).alias("kind"), i.alias("nth"), F.length(m["gap"]).alias("gap"),
            F.length(m["hit"]).alias("size"), (F.length(m["value"]) >= least).alias("ok")),
    )
    return F.when(text.rlike(pattern), each).otherwise(
        F.array().cast("array<struct<kind:int,nth:int,gap:int,size:int,ok:boolean>>"))


def _text_key(text: Column) -> Column:
    """Names a text by 96 bits of hashes; equal texts have the same secrets and are looked at once."""
    return F.struct(F.xxhash64(text).alias("h1"), F.hash(text).alias("h2"))


def _scan(texts: DataFrame) -> DataFrame:
    """``text_key`` and ``matches`` of every distinct text that has any, materialised."""
    text = F.col("body")
    weak = F.when(text.rlike(ACCESS), F.concat(
        _matches(text, "key", KEY), _matches(text, "endpoint", ENDPOINT)))
    strong = F.concat(_matches(text, "assign", ASSIGN), _matches(text, "access", ACCESS),
                      _matches(text, "hex", HEX))
    found = texts.where(text.rlike(f"{ASSIGN}|{ACCESS}|{HEX}")).select(
        _text_key(text).alias("text_key"),
        F.when(weak.isNull(), strong).otherwise(F.concat(strong, weak)).alias("matches"))
    return cut_lineage(found.groupBy("text_key").agg(F.first("matches").alias("matches")))


def _spans(scanned: DataFrame) -> DataFrame:
    """``text_key``, ``kind``, ``start`` and ``stop`` (exclusive) of every match that counts."""
    so_far = Window.partitionBy("text_key", "kind").orderBy("nth")
    return (
        scanned.select("text_key", F.inline("matches"))
        .withColumn("stop", F.sum(F.col("gap") + F.col("size")).over(so_far))
        .where("ok").select("text_key", "kind", (F.col("stop") - F.col("size")).alias("start"), "stop")
    )


def _linked(spans: DataFrame) -> DataFrame:
    """The weak spans whose complementary parts stand within their scope.

    Identifiers and parts meet in cells of ``SCOPE`` characters, so a text with
    many of either is joined piece by piece.
    """
    cell = F.floor(F.col("start") / SCOPE)
    ids = spans.where(F.col("kind") == KINDS.index("access")).select(
        "text_key", F.col("start").alias("id_start"),
        F.explode(F.array(cell - 1, cell, cell + 1)).alias("cell"))
    others = spans.where(~F.col("kind").isin(KINDS.index("access"), KINDS.index("hex")))
    near = others.withColumn("cell", cell).join(ids, ["text_key", "cell"]).where(
        F.abs(F.col("start") - F.col("id_start")) <= SCOPE)
    has_key = F.max(F.col("kind") != KINDS.index("endpoint")).over(Window.partitionBy("text_key", "id_start"))
    return (
        near.withColumn("has_key", has_key)
        .where((F.col("kind") == KINDS.index("key"))
               | ((F.col("kind") == KINDS.index("endpoint")) & F.col("has_key")))
        .select("text_key", "kind", "start", "stop").distinct()
    )


def _found(scanned: DataFrame) -> DataFrame:
    spans = _spans(scanned)
    return spans.where(F.col("kind") < len(BASE)).unionByName(_linked(spans))


def find_secrets(docs: DataFrame, text_col: str = "text", carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per input row: ``row`` (struct of the carried columns) and ``spans``.

    ``spans`` is an array of (start, kind number, stop, kind) in code points,
    stop exclusive, sorted by start and then kind.  A missing or empty text has
    none; repeated rows are reported each.
    """
    text = F.col(f"`{text_col}`")
    found = _found(_scan(docs.select(text.alias("body"))))
    names = F.array(*[F.lit(k) for k in KINDS])
    lists = cut_lineage(found.groupBy("text_key").agg(F.sort_array(F.collect_list(F.struct(
        "start", "kind", "stop", F.get(names, F.col("kind")).alias("name")))).alias("spans")))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"), _text_key(text).alias("text_key"))
    return rows.join(lists, "text_key", "left").select(
        "row", F.coalesce("spans", F.array().cast(lists.schema["spans"].dataType)).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:stop`` joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["name"], s["start"], s["stop"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one."""
    reach = lambda i: F.coalesce(F.array_max(F.transform(F.slice(spans, 1, i), lambda s: s["stop"])), F.lit(0))
    starts = F.filter(F.transform(spans, lambda s, i: F.struct(
        s["start"].alias("start"), s["name"].alias("name"), reach(i).alias("before"))),
        lambda s: (s["start"] >= s["before"]))
    pieces = F.transform(starts, lambda s: F.concat(
        F.substring(text, s["before"] + 1, s["start"] - s["before"]), F.lit("["), s["name"], F.lit("]")))
    last = F.array_max(F.transform(spans, lambda s: s["stop"]))
    return F.when(F.size(spans) == 0, text).otherwise(
        F.concat(F.array_join(pieces, ""), F.substring(text, last + 1, F.length(text))))
