"""Personal data in whole texts, by weak supervision.

Four exact patterns always count: e-mail and IP addresses, card and phone
numbers.  They miss what stands too close to other digits, and secrets such as
passwords.  For those, looser candidates are put to a vote: a format labeler, a
gazetteer labeler and a context labeler each say yes, no or nothing.
Expectation-maximisation over the votes of all documents estimates how reliable
each labeler is for each kind, and its posterior labels train a logistic
classifier that decides on every candidate.

Votes have a fixed number of patterns, so only their counts leave the tasks.
Positions are code points with exclusive ends.  Null and empty texts have no
spans; without candidates there is no classifier and only exact spans remain.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keystone.llm.batches import limit_batches, slices
from keystone.llm.toxicity import fit_linear
from keystone.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "secret")
EXACT = KINDS[:4]
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
ANY_DIGIT = re.compile(r"[0-9]")
#: Candidates; each holds a digit.
LOOSE = {
    "card": re.compile(r"(?<![0-9A-Za-z])[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4,7}(?![0-9A-Za-z])"),
    "phone": re.compile(r"(?<![0-9])(?:\+?[0-9]{1,3}[ .-]?)?\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])"),
    "secret": re.compile(r"(?<=[=:\"'\s])(?=[A-Za-z_+/-]*[0-9])[A-Za-z0-9_+/-]{12,}"),
}
#: Words that announce personal data, by kind.
CONTEXT = {
    "card": re.compile(r"card|visa|credit|account|pay|@|\+[0-9]", re.I),
    "phone": re.compile(r"phone|call|tel|mobile|fax|@|contact", re.I),
    "secret": re.compile(r"(?:pass(?:word|wd)?|pwd|token|secret|key|auth|credential)s?\W{0,4}$", re.I),
}
#: First digits of card issuers, and of numbers in the North American plan.
ISSUERS = ("34", "35", "36", "37", "38", "4", "50", "51", "52", "53", "54", "55", "6")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    twice = [int(c) * 2 for c in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(x - 9 if x > 9 else x for x in twice)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            end = found.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def exact_spans(text: str) -> list[tuple[str, int, int]]:
    """Leftmost non-overlapping matches of each exact pattern, in the order of ``KINDS``, then by start."""
    spans = [("email", a, b) for a, b in _emails(text)]
    if not ANY_DIGIT.search(text):
        return spans
    for m in IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in m[0].split("."))):
            spans.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d):
            spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return spans


def candidates(text: str, exact: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, tuple[int, int, int]]]:
    """Looser spans that overlap no exact one, each with the votes (1, -1 or 0) of format, gazetteer and context."""
    if not ANY_DIGIT.search(text):
        return
    taken = [(a, b) for _, a, b in exact]
    for kind, pattern in LOOSE.items():
        for m in pattern.finditer(text):
            start, end = m.span()
            if any(a < end and start < b for a, b in taken):
                continue
            value, digits = m[0], _digits(m[0])
            if kind == "card":
                form = 1 if passes_luhn(digits) else -1
                listed = 1 if digits.startswith(ISSUERS) else -1
            elif kind == "phone":
                form = 1 if "(" in value or value[0] == "+" else 0
                listed = 1 if digits[-10] in "23456789" and len(digits) <= 13 else -1
            else:
                # Mixed digits and letters, and many different ones.
                form = 1 if 2 <= len(digits) < len(value) else -1
                listed = -1 if value.isdigit() else 1 if len(set(value)) >= 8 else 0
            near = CONTEXT[kind].search(text, max(0, start - 40), start)
            yield kind, start, end, (form, listed, 1 if near else -1 if kind == "secret" else 0)


def _features(kind: str, votes: tuple[int, ...]) -> list[float]:
    return [float(v) if kind == k else 0.0 for k in LOOSE for v in votes] + [float(kind == k) for k in LOOSE]


def fit_labelers(counts: dict[tuple[str, tuple[int, ...]], int], rounds: int = 50) -> dict[tuple[str, tuple[int, ...]], float]:
    """The classifier's probability for each kind and pattern of votes, from how often each occurs."""
    if not counts:
        return {}
    keys, n = list(counts), np.array(list(counts.values()), float)
    kinds, votes = np.array([k for k, _ in keys]), np.array([v for _, v in keys], float)
    # Starts from the majority; labelers are taken to be right in four of five cases until votes say otherwise.
    posterior = 1 / (1 + np.exp(-votes.sum(axis=1)))
    for _ in range(rounds):
        evidence = np.zeros(len(n))
        for kind in LOOSE:
            own = kinds == kind
            right = np.where(votes[own] > 0, posterior[own, None], 1 - posterior[own, None]) * (votes[own] != 0)
            said = n[own, None] * (votes[own] != 0)
            weight = 0.1 * n[own].sum() + 1
            accuracy = ((n[own, None] * right).sum(axis=0) + 0.8 * weight) / (said.sum(axis=0) + weight)
            evidence[own] = votes[own] @ np.log(accuracy / (1 - accuracy + 1e-6))
        posterior = 1 / (1 + np.exp(-np.clip(evidence, -30, 30)))
    x = np.array([_features(*k) for k in keys])
    share = np.maximum(1, np.round(1000 * n / n.sum())).astype(int)
    *w, bias = fit_linear(np.repeat(x, share, axis=0), np.repeat(posterior, share))
    return dict(zip(keys, (1 / (1 + np.exp(-(x @ np.array(w) + bias)))).tolist()))


def fit(docs: DataFrame) -> dict[tuple[str, tuple[int, ...]], float]:
    """Count the votes on all candidates of ``text`` and fit the classifier."""
    limit_batches(docs.sparkSession)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [t for t in batch["text"].to_pylist() if t]
            found = [(k, *v) for t in texts for k, _, _, v in candidates(t, exact_spans(t))]
            if found:
                yield pa.record_batch([pa.array(c) for c in zip(*found)], ["kind", "a", "b", "c"])

    votes = docs.select("text").mapInArrow(vote, "kind string, a long, b long, c long")
    rows = votes.groupBy("kind", "a", "b", "c").agg(F.count("*").alias("n")).orderBy("kind", "a", "b", "c").collect()
    return fit_labelers({(r["kind"], (r["a"], r["b"], r["c"])): r["n"] for r in rows})


def _all_spans(text: str, model: dict[tuple[str, tuple[int, ...]], float]) -> list[tuple[str, int, int, bool]]:
    exact = exact_spans(text)
    more = [(k, a, b) for k, a, b, v in candidates(text, exact) if model.get((k, v), 0) >= 0.5]
    return sorted([(*s, True) for s in exact] + [(*s, False) for s in more], key=lambda s: (KINDS.index(s[0]), s[1]))


def _redacted(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, end = [], 0
    for kind, start, stop in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= end:
            parts += [text[end:start], f"<{kind}>"]
        end = max(end, stop)
    return "".join(parts) + text[end:]


def find_spans(text: Column, model: dict[tuple[str, tuple[int, ...]], float]) -> Column:
    """All spans of a text as ``array<struct<kind, start, end, exact>>``, by kind, then start."""
    kind_of = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("exact", pa.bool_())])

    @F.arrow_udf("array<struct<kind string, start bigint, end bigint, exact boolean>>")
    def found(texts: pa.Array) -> pa.Array:
        names = ("kind", "start", "end", "exact")
        return pa.array([[dict(zip(names, s)) for s in _all_spans(t or "", model)] for t in texts.to_pylist()], pa.list_(kind_of))

    return found(text)


def redact(text: Column, model: dict[tuple[str, tuple[int, ...]], float]) -> Column:
    """``text`` with every span, overlapping ones together, replaced by its kind in angle brackets."""

    @F.arrow_udf("string")
    def replaced(texts: pa.Array) -> pa.Array:
        return pa.array([t and _redacted(t, [s[:3] for s in _all_spans(t, model)]) for t in texts.to_pylist()], pa.string())

    return replaced(text)


def _digest_line(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the personal data in all documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    spans = docs.select("doc_id", find_spans(F.col("text"), fit(docs)).alias("found"))
    exact = F.filter("found", lambda s: s["exact"])
    return spans.select(
        "doc_id", *[_count_exact(k) for k in EXACT],
        F.sha2(_digest_line(exact), 256).alias("base_sha256"), _digest_line(F.col("found")).alias("spans"),
    )


def _count_exact(kind: str) -> Column:
    return F.size(F.filter("found", lambda s: s["exact"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")
