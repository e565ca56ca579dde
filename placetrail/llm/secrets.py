"""Secret scanning: credential patterns, and guess costs of values in credential contexts.

Three fixed patterns find assigned credentials, access-key ids and long hexadecimal
strings. Beside them, any value that a text assigns to something named like a credential
is priced: the cheapest way to write it as a sequence of words, dates, repeats, keyboard
walks and plain characters gives the number of guesses an attacker needs. Costly values
are secrets; "password: required" is not. Words are ranked by how often they occur in all texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetrail.llm.tables import steps, texts_of
from placetrail.session import keep

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "guess")

# What a credential's name holds, in lower case; a text without any of these has no context.
CONTEXT_WORDS = ("passw", "passphrase", "passcode", "pwd", "secret", "token", "apikey", "api_key", "api-key",
                 "access_key", "access-key", "private_key", "private-key", "credential")
CONTEXT = re.compile(
    r"(?:passw(?:or)?d|passphrase|passcode|pwd|secret|token|api[_-]?key|access[_-]?key|private[_-]?key|credentials?)"
    r"""[a-z0-9_-]{0,32}["'\]]{0,2}[\x20\t]{0,8}(?::=|=>|->|[:=])[\x20\t]{0,8}(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"'<>,;|]+))""",
    re.I | re.A)

# Common passwords and placeholder words, most frequent first: the position is the number of guesses.
COMMON_WORDS = (
    "password", "secret", "admin", "welcome", "login", "letmein", "qwerty", "monkey", "dragon", "master",
    "default", "example", "changeme", "test", "user", "guest", "root", "none", "null", "true", "false",
    "required", "optional", "string", "value", "your", "token", "key", "here", "name", "hello", "love",
    "football", "baseball", "sunshine", "princess", "shadow", "iloveyou", "summer", "winter", "spring",
    "autumn", "monday", "friday", "company", "server", "database", "config", "field", "text", "number",
    "pass", "word", "redacted", "hidden", "placeholder", "undefined", "environment", "variable", "the", "and",
    "nothing", "something", "unknown", "missing", "invalid", "expired", "disabled", "enabled",
)
# How many of the commonest words of the texts are known: a word beyond them costs about as much as five characters.
KNOWN_WORDS = 50_000
WORD = re.compile(r"[^\W\d_]{3,24}")
# Distinct words that a task counts before it hands its counts on.
COUNTED_AT_ONCE = 200_000
KEYBOARD_ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz")
LEET = str.maketrans("4@310$57", "aaeiosst")
DATE = re.compile(r"(?:19|20)\d\d(?:([-/.]?)\d{1,2}\1\d{1,2})?|\d{1,2}([-/.])\d{1,2}\2(?:19|20)?\d\d")
REPEAT = re.compile(r"(.{1,8}?)\1+", re.S)
LONGEST_WORD = 24
SECRET_COST = 7.0


def _neighbours() -> frozenset[str]:
    pairs = [row[i:i + 2] for row in KEYBOARD_ROWS for i in range(len(row) - 1)]
    return frozenset(pairs + [p[::-1] for p in pairs])


NEIGHBOURS = _neighbours()


def word_ranks(words: Iterable[str] = ()) -> dict[str, float]:
    """log10 of the guesses that reach each word: common passwords first, then ``words`` in their order."""
    rank: dict[str, float] = {}
    for known in (COMMON_WORDS, words):
        for i, word in enumerate(known):
            rank[word] = min(rank.get(word, math.inf), math.log10(i + 2))
    return rank


RANKS = word_ranks()


def guess_cost(value: str, rank: dict[str, float] = RANKS) -> float:
    """log10 of the guesses needed for the value, by its cheapest segmentation.

    A plain character costs 1, a word its ``rank`` (more when letters are replaced or
    in mixed case), a date 4, a keyboard or alphabet walk and a repeat little more than their
    start. The empty value costs 0. Time and memory grow with the length of the value.
    """
    low, n = value.lower(), len(value)
    plain = low.translate(LEET)
    spans: dict[int, list[tuple[int, float]]] = {}
    for m in DATE.finditer(value):
        spans.setdefault(m.end(), []).append((m.start(), 4.0 if m.end() - m.start() > 4 else 2.0))
    for m in REPEAT.finditer(value):
        if m.end() - m.start() > 2:
            times = (m.end() - m.start()) / len(m[1])
            spans.setdefault(m.end(), []).append((m.start(), len(m[1]) + math.log10(times)))
    walk = 0
    best = [0.0] * (n + 1)
    for end in range(1, n + 1):
        cost = best[end - 1] + 1.0
        if end > 1:
            walk = walk if low[end - 2:end] in NEIGHBOURS else end - 1
        if end - walk >= 3:
            cost = min(cost, best[walk] + 1.5 + math.log10(end - walk))
        for start in range(max(0, end - LONGEST_WORD), end - 2):
            word = plain[start:end]
            if word in rank:
                changed = 0.5 * (word != low[start:end]) + 0.3 * (value[start:end] != low[start:end])
                cost = min(cost, best[start] + rank[word] + changed)
        for start, price in spans.get(end, ()):
            cost = min(cost, best[start] + price)
        best[end] = cost
    return best[n]


def common_words(docs: DataFrame, limit: int = KNOWN_WORDS) -> list[str]:
    """The commonest words of all texts in lower case, most frequent first, ties in alphabetical order.

    Words inside values of credential contexts don't count, or a password would vouch for itself.
    Words of about equal frequency are taken all or none, as long as no more than ``limit`` come
    together; only these reach the driver. Tasks count before the shuffle.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def counts() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for part in steps(batch, "text"):
                for text in texts_of(part):
                    low = text.lower()
                    if any(w in low for w in CONTEXT_WORDS):
                        low = CONTEXT.sub(" ", low)
                    seen.update(WORD.findall(low))
                    if len(seen) > COUNTED_AT_ONCE:
                        yield counts()
                        seen.clear()
        yield counts()

    counted = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word string, n bigint")
    # Eight levels for each doubling of the count, so a few hundred at most.
    words = keep(counted.groupBy("word").agg(F.sum("n").alias("n")).withColumn("level", F.floor(8 * F.log2("n"))))
    room, lowest = limit, None
    for row in sorted(words.groupBy("level").agg(F.count("*").alias("words")).collect(), reverse=True):
        room -= row["words"]
        if room < 0:
            break
        lowest = row["level"]
    if lowest is None:
        return []
    top = words.where(F.col("level") >= lowest).collect()
    return [row["word"] for row in sorted(top, key=lambda row: (-row["n"], row["word"]))]


def find_secrets(text: str, rank: dict[str, float] = RANKS, least_cost: float = SECRET_COST) -> list[tuple]:
    """Spans (start, kind number, end, value start) of one text in order of start, then kind.

    The value start is where the credential itself begins, so a caller can keep its name.
    """
    found = []
    low = text.lower()
    if any(w in low for w in CONTEXT_WORDS):
        found += [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
        covered = {m[3]: m[2] for m in found}
        for m in CONTEXT.finditer(text):
            start, end = m.span(m.lastindex)
            if end - start >= 6 and covered.get(start, 0) < end and guess_cost(text[start:end], rank) >= least_cost:
                found.append((start, 3, end, start))
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)]
    return sorted(found)


SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                ("value_start", pa.int64())]))


def scan_secrets(docs: DataFrame, id_column: str = "doc_id", words: Iterable[str] | None = None,
                 least_cost: float = SECRET_COST) -> DataFrame:
    """All secrets of each text: the id and ``spans``, an array of (kind, start, end, value_start).

    Offsets count code points, ends are exclusive. Kinds are ``assign``, ``access``, ``hex``
    and ``guess``. One row per input row; a null or empty text has no spans, and repeated ids
    each keep their own row. Other columns are not read. ``words`` are known words, most frequent
    first; by default those of ``docs``.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col("text").cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    known = docs.sparkSession.sparkContext.broadcast(word_ranks(common_words(docs) if words is None else words))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch, "text"):
                spans = [[{"kind": KINDS[k], "start": s, "end": e, "value_start": v}
                          for s, k, e, v in find_secrets(t, known.value, least_cost)] for t in texts_of(part)]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(spans, SPAN_TYPE)], ["id", "spans"])

    schema = f"id {id_type}, spans array<struct<kind:string,start:bigint,end:bigint,value_start:bigint>>"
    return rows.mapInArrow(scan, schema).withColumnRenamed("id", id_column)


def span_report(scanned: DataFrame) -> DataFrame:
    """Counts per kind and the spans as text (``kind:start:end``, comma-joined) for each document."""
    joined = "array_join(transform({}, s -> concat(s.kind, ':', s.start, ':', s.end)), ',')"
    base = "filter(spans, s -> s.kind != 'guess')"
    return scanned.select(
        "doc_id",
        *[F.expr(f"cast(size(filter(spans, s -> s.kind = '{k}')) as bigint)").alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(F.expr(joined.format(base)), 256).alias("base_sha256"),
        F.expr(joined.format("spans")).alias("spans"),
    )


def redact_secrets(docs: DataFrame, mark: str = "[secret]", words: Iterable[str] | None = None) -> DataFrame:
    """The documents with every secret value replaced by ``mark``; names of credentials stay.

    Rows, columns and their order stay as they are; ``n_chars`` is brought up to date when
    there is such a column. A null text stays null. ``words`` as in ``scan_secrets``.
    """
    known = docs.sparkSession.sparkContext.broadcast(word_ranks(common_words(docs) if words is None else words))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch, "text"):
                texts = [t if t is None else _redacted(t, mark, known.value) for t in part.column("text").to_pylist()]
                at = part.schema.get_field_index("text")
                yield part.set_column(at, part.schema.field(at), pa.array(texts, part.schema.field(at).type))

    out = docs.mapInArrow(clean, docs.schema)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out


def _redacted(text: str, mark: str, rank: dict[str, float]) -> str:
    out, at = [], 0
    for start, end in sorted((v, e) for _, _, e, v in find_secrets(text, rank)):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join(out) + text[at:] if out else text
