"""Secrets in texts: known forms by pattern, and strings that look random by the entropy of a sliding window.

Three forms are found by pattern: values assigned to a name such as ``password`` (``assign``), access keys (``access``) and
long runs of hexadecimal digits (``hex``). Other secrets have no form but look random. So every string of at least
``WINDOW`` characters without a blank is a candidate. In it, each run of one character class is walked with a window, whose
Shannon entropy is kept up to date from the counts of the character that enters and the one that leaves. Where it reaches the
class's threshold and the window mixes letters with digits, the window is part of a span of kind ``entropy``. Candidates that
match an allow-list, such as links, numbered alphabets or identifiers that are public by design, are left out.

Spans are in characters (code points), the end exclusive. Spans of kind ``entropy`` that touch one of a known form aren't
repeated; spans of known forms always stay, also if the allow-list matches.

Defined cases: a null or empty text has no spans; repeated rows give repeated results; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from math import log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronovec.llm.texts import read_documents
from chronovec.session import ship_package

#: Known forms: pattern, the group whose length counts, and the least length.
FORMS = {
    "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}
KINDS = (*FORMS, "entropy")
WINDOW = 20
#: Character classes and the entropy in bits per character from which a window counts. Random strings of 20 characters have
#: about 3.5 bits in the first and 4.1 in the second; words run together have up to 3.8.
CLASSES = {r"[0-9A-Fa-f]": 3.0, r"[0-9A-Za-z+/_=-]": 3.9}
#: Candidates that hold one of these are no secrets.
ALLOWED = (
    r"(?i)^\W*(?:https?|ftp)://",
    r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    r"(?i)abcdefgh|0123456789|example|placeholder|changeme",
    r"(?i)\bsha(?:1|256|384|512)[-:=]",
    r"^data:",
)
_CANDIDATE = re.compile(rf"\S{{{WINDOW},}}")
#: What a character that occurs n times in a window takes off its entropy, as a whole number, so that long walks don't drift.
_UNIT = 1 << 32
_COST = [0] + [round(_UNIT * n * log2(n)) for n in range(1, WINDOW + 2)]


def _known_patterns() -> dict[str, tuple[re.Pattern, int, int]]:
    found = {kind: (re.compile(form, re.ASCII | re.IGNORECASE if kind == "assign" else re.ASCII), *rest) for kind, (form, *rest) in FORMS.items()}
    # A run that is too short is dropped as a whole, so only runs long enough need to be looked for.
    return found | {"hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32)}


_KNOWN = _known_patterns()
_RUNS = [(re.compile(f"{chars}{{{WINDOW},}}"), least) for chars, least in CLASSES.items()]


def known_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """``start, number of the kind, end`` of the known forms."""
    for kind, (pattern, group, least) in enumerate(_KNOWN.values()):
        for found in pattern.finditer(text):
            if len(found[group]) >= least:
                yield found.start(), kind, found.end()


def random_looking(run: str, least: float) -> Iterator[tuple[int, int]]:
    """Where windows of a run have at least this entropy and hold letters and digits; overlapping ones are joined."""
    counts: dict[str, int] = {}
    cost, digits, start, end = 0, 0, -1, -1
    most = _UNIT * WINDOW * (log2(WINDOW) - least) + WINDOW  # entropy = log2(WINDOW) - cost / WINDOW
    for i, char in enumerate(run):
        n = counts.get(char, 0)
        counts[char] = n + 1
        cost += _COST[n + 1] - _COST[n]
        digits += char.isdigit()
        if i >= WINDOW:
            gone = run[i - WINDOW]
            n = counts[gone]
            counts[gone] = n - 1
            cost += _COST[n - 1] - _COST[n]
            digits -= gone.isdigit()
        if i >= WINDOW - 1 and cost <= most and 0 < digits < WINDOW:
            first = i + 1 - WINDOW
            if first > end:
                if end > 0:
                    yield start, end
                start = first
            end = i + 1
    if end > 0:
        yield start, end


def entropy_spans(text: str, allowed: re.Pattern | None) -> list[tuple[int, int]]:
    """Spans of random-looking strings, those that touch joined."""
    found = []
    for candidate in _CANDIDATE.finditer(text):
        runs = [(run, least) for pattern, least in _RUNS for run in pattern.finditer(candidate[0])]
        if runs and not (allowed and allowed.search(candidate[0])):
            at = candidate.start()
            found += [(at + run.start() + a, at + run.start() + b) for run, least in runs for a, b in random_looking(run[0], least)]
    joined: list[tuple[int, int]] = []
    for start, end in sorted(found):
        if joined and start <= joined[-1][1]:
            joined[-1] = joined[-1][0], max(end, joined[-1][1])
        else:
            joined.append((start, end))
    return joined


def scan(text: str, allowed: re.Pattern | None) -> list[tuple[int, int, int]]:
    """All spans as ``start, number of the kind, end``, in order."""
    known = sorted(known_spans(text))
    found, at, reached = [], 0, -1
    for start, end in entropy_spans(text, allowed):
        while at < len(known) and known[at][0] <= end:
            reached = max(reached, known[at][2])
            at += 1
        if reached < start:
            found.append((start, len(FORMS), end))
    return sorted(known + found)


_SPAN = "struct<kind: string, start: int, end: int>"


def secret_spans(spark: SparkSession, text: Column, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """An array of ``kind, start, end`` for every text. ``allowed`` are patterns of strings that are no secrets."""
    ship_package(spark)

    @F.arrow_udf(f"array<{_SPAN}>")
    def spans(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        suppressed = re.compile("|".join(f"(?:{_scoped(p)})" for p in allowed)) if allowed else None
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for column in columns:
            found = (scan(text.as_py() or "", suppressed) for text in column)
            yield pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in one] for one in found], kind)

    return spans(text)


def _scoped(pattern: str) -> str:
    """A leading ``(?i)`` as a group of its own, so that patterns can be joined."""
    return f"(?i:{pattern[4:]})" if pattern.startswith("(?i)") else pattern


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of known secrets, all spans, and a digest of the known ones."""
    found = read_documents(spark, data_dir).select("doc_id", secret_spans(spark, F.col("text")).alias("found"))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("long")

    known = F.filter("found", lambda s: s.kind != "entropy")
    return found.select(
        "doc_id",
        *[number(kind).alias(f"n_{kind}") for kind in FORMS],
        F.sha2(written(known).cast("binary"), 256).alias("base_sha256"),
        written(F.col("found")).alias("spans"),
    )
