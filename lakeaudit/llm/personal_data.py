"""Find personal data: e-mail addresses, IP addresses, payment cards and phone numbers.

Strict formats give the certain spans. Wide generators propose further spans that may overlap each
other, such as a phone number without its country code or an address with blanks around the at
sign. Boosted trees judge these by their format and the words around them; they learn from all
proposals that the strict formats decide, without seeing what those formats insist on. For each
kind the threshold is the lowest score at which held-out proposals reach ``PRECISION``.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeaudit.llm.common import read_table, slices, stored

KINDS = ("email", "ip", "card", "phone")
PRECISION = 0.95

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_WIDE = {
    "email": re.compile(r"[\w.%+-]{1,64}(?: ?@ ?| ?[\[(]at[\])] ?)[\w-]{1,63}(?:(?: ?\. ?| ?[\[(]dot[\])] ?)[\w-]{1,63}){1,5}"),
    "ip": re.compile(r"(?<![0-9.])[0-9]{1,3}(?:(?: ?\. ?|\[\.\])[0-9]{1,3}){3}(?![0-9])"),
    "card": re.compile(r"(?<![0-9A-Za-z])[0-9]{4}(?:[\x20./-]{0,3}[0-9]{2,6}){2,5}(?![0-9A-Za-z])"),
    "phone": re.compile(r"(?<![0-9A-Za-z])(?:\+|00|\()?[0-9]{1,4}(?:[\x20()./-]{1,3}[0-9]{2,5}){1,5}(?![0-9A-Za-z])"),
}
_HINTS = {
    "email": re.compile(r"\b(?:e-?mail|mail|contact|write)\b", re.I),
    "ip": re.compile(r"\b(?:ip|host|server|address)\b", re.I),
    "card": re.compile(r"\b(?:card|credit|visa|payment|account)\b", re.I),
    "phone": re.compile(r"\b(?:phone|tel|call|mobile|fax|cell)\b", re.I),
}


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    last = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            yield Span("email", start, found.end())
            last = found.end()
        at = text.find("@", max(at + 1, last))


def strict_spans(text: str) -> list[Span]:
    """Spans of the strict formats, in time that grows with the text."""
    found = list(_emails(text))
    if any(d in text for d in "0123456789"):
        for m in _IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m[0].split(".")):
                found.append(Span("ip", *m.span()))
        for m in _CARD.finditer(text):
            digits = re.sub(r"\D", "", m[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append(Span("card", *m.span()))
        for m in _PHONE.finditer(text) if "+" in text else ():
            if 10 <= sum(map(str.isdigit, m[0])) <= 15:
                found.append(Span("phone", *m.span()))
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def proposals(text: str) -> list[Span]:
    """Spans of the wide generators, which may overlap."""
    digits = any(d in text for d in "0123456789")
    return [
        Span(kind, *m.span())
        for kind in KINDS
        if (digits if kind != "email" else "@" in text or "at)" in text or "at]" in text)
        for m in _WIDE[kind].finditer(text)
    ]


def refused(text: str, span: Span) -> bool:
    """Whether a proposal has the strict format of its kind and fails its check."""
    groups = re.findall(r"[0-9]+", text[span.start : span.end])
    if span.kind == "card":
        return 14 <= sum(map(len, groups)) <= 19 and not luhn("".join(groups))
    return span.kind == "ip" and any(int(g) > 255 for g in groups)


def features(text: str, span: Span) -> list[float]:
    """Format and context of a proposal, without its plus sign or the blanks it holds."""
    own = text[span.start : span.end]
    groups = re.findall(r"[0-9]+", own)
    digits = "".join(groups)
    before, after = text[max(0, span.start - 40) : span.start], text[span.end : span.end + 20]
    return [
        float(KINDS.index(span.kind)),
        float(len(digits)),
        float(len(groups)),
        float(max(map(len, groups), default=0)),
        float(len(groups[-1]) if groups else 0),
        float(luhn(digits)) if digits else 0.0,
        float(max((int(g[:9]) for g in groups), default=0) <= 255),
        float(own.count(".")),
        float(own.count("-") + own.count("(")),
        float(sum(map(str.isalpha, own))),
        float(bool(_HINTS[span.kind].search(before))),
        float(before[-1:].isalnum() or before[-1:] in ("=", "/", "#")),
        float(after[:1].isalnum() or after[:1] in ("=", "/", "%")),
    ]


def spell(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def _propose(docs: DataFrame) -> DataFrame:
    """Strict spans of each row, and its proposals with features and what a strict format says of them, if any does."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in slices(batches):
            out = []
            for doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text")), strict=True):
                strict = strict_spans(text or "")
                wide = []
                for span in proposals(text or ""):
                    over = [s for s in strict if s.start < span.end and span.start < s.end]
                    goal = float(any(s.kind == span.kind for s in over)) if over or refused(text, span) else None
                    wide.append({**span._asdict(), "features": features(text, span), "goal": goal})
                counts = {f"n_{k}": sum(s.kind == k for s in strict) for k in KINDS}
                out.append({"doc_id": doc_id, "row": row, **counts, "strict": spell(strict), "wide": wide})
                row += 1
            yield pa.RecordBatch.from_pylist(out, schema=arrow)

    wide = pa.struct(
        [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("features", pa.list_(pa.float64())), ("goal", pa.float64())]
    )
    counts = [(f"n_{k}", pa.int64()) for k in KINDS]
    arrow = pa.schema([("doc_id", pa.int64()), ("row", pa.int64()), *counts, ("strict", pa.string()), ("wide", pa.list_(wide))])
    schema = (
        f"doc_id long, row long, {', '.join(f'n_{k} long' for k in KINDS)}, strict string, "
        "wide array<struct<kind: string, start: int, end: int, features: array<double>, goal: double>>"
    )
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, schema)


def _judged(wide: DataFrame) -> DataFrame | None:
    """Proposals that no strict format settles and that the trees accept, best first in each row.

    None if the settled proposals do not hold enough of both outcomes to learn from.
    """
    settled = stored(wide.filter("goal is not null"), "pii-settled")
    held = F.pmod(F.xxhash64(F.lit("held"), "row"), F.lit(4)) == 0
    outcomes = {(r["held"], r["goal"]): r["count"] for r in settled.groupBy(held.alias("held"), "goal").count().collect()}
    if min(outcomes.get((h, g), 0) for h in (True, False) for g in (0.0, 1.0)) < 5:
        return None
    vectors = lambda df: df.withColumn("vector", array_to_vector("features"))
    trees = GBTClassifier(featuresCol="vector", labelCol="goal", maxIter=10, maxDepth=3, seed=7).fit(
        vectors(settled.filter(~held))
    )
    sure = lambda df: trees.transform(vectors(df)).withColumn("sure", vector_to_array("probability")[1])
    scores = sure(settled.filter(held)).groupBy("kind", "sure").agg(F.sum("goal").alias("hits"), F.count("goal").alias("n"))
    ranked = Window.partitionBy("kind").orderBy(F.desc("sure"))  # one row for each score that the trees give
    right = F.sum("hits").over(ranked) / F.sum("n").over(ranked)
    thresholds = scores.withColumn("right", right).filter(F.col("right") >= PRECISION).groupBy("kind").agg(F.min("sure").alias("least"))
    return (
        sure(wide.filter("goal is null"))
        .join(F.broadcast(thresholds), "kind")  # one row for each kind
        .filter(F.col("sure") >= F.greatest("least", F.lit(0.5)))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("sure", "kind", "start", "end")), asc=False).alias("added"))
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, counts by kind and digest of the strict spans, and all ``spans``, for every row.

    Spans are ``kind:start:end`` in code points, the end exclusive, by start and joined by commas.
    Accepted proposals are added where they overlap neither a strict span nor a surer one. NULL
    and empty texts have no spans. Repeated rows and NULL ids are rows like others; further
    columns are ignored.
    """
    found = stored(_propose(docs), "pii-spans")
    judged = _judged(found.select("row", F.inline("wide")))
    added = "array<struct<sure: double, kind: string, start: int, end: int>>"
    rows = found.drop("wide")
    rows = rows.join(judged, "row", "left") if judged else rows.withColumn("added", F.lit(None).cast(added))
    names = ["doc_id", *(f"n_{k}" for k in KINDS)]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_spans = []
            for strict, more in zip(*(batch.column(c).to_pylist() for c in ("strict", "added")), strict=True):
                if more:
                    parts = (s.split(":") for s in strict.split(",") if s)
                    spans = [Span(kind, int(start), int(end)) for kind, start, end in parts]
                    for m in more:
                        if all(m["end"] <= s.start or s.end <= m["start"] for s in spans):
                            spans.append(Span(m["kind"], m["start"], m["end"]))
                    strict = spell(sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind))))
                all_spans.append(strict)
            digests = [hashlib.sha256(s.encode()).hexdigest() for s in batch.column("strict").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(digests, pa.string()), pa.array(all_spans, pa.string())],
                [*names, "base_sha256", "spans"],
            )

    schema = f"doc_id long, {', '.join(f'n_{k} long' for k in KINDS)}, base_sha256 string, spans string"
    return rows.mapInArrow(merge, schema)


def redact(text: str, spans: str) -> str:
    """``text`` with each span replaced by its kind in brackets."""
    for span in reversed([s.split(":") for s in spans.split(",") if s]):
        text = f"{text[: int(span[1])]}[{span[0]}]{text[int(span[2]) :]}"
    return text


def corpus_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents."""
    return find_personal_data(read_table(spark, folder, "documents"))
