"""Personal data in texts: fixed forms, and identifiers learned from context.

Emails, IP addresses, card and phone numbers are found by their form. They are
the seeds for finding identifiers of other forms:

1. Every token with an ``@`` or several digits is a possible identifier, and
   so is a row of digit groups such as ``555 0123``. The words beside it, with
   its rough shape, are its lexical patterns.
2. Patterns and tokens form a graph. A pattern is trusted for a kind when
   tokens known to be of that kind far outweigh the others in it: those of
   other kinds and those that are plainly something else, such as dates, count
   in full, unknown ones in part. A token is then known as well when the
   patterns it stands in are trusted. Spark scores both sides in turns, so
   known tokens lead to patterns and those to tokens.
3. Occurrences of tokens learned this way are added to the spans.

The spans found by form always stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from sys import maxsize

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.batches import slices, stored, table

KINDS = ("email", "ip", "card", "phone")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9][0-9.]*")
ADDRESS = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])+")
INTERNATIONAL = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NO_DIGIT = re.compile(r"[^0-9]")

POSSIBLE = re.compile(r"[0-9@]\S*")
WORD = re.compile(r"\w+")
GROUPS = re.compile(r"(?<![\w@+.,/-])\(?[0-9]++\)?(?:[ -]\(?[0-9]++\)?)++")
# Dates, times, amounts and web addresses.
OTHER = re.compile(r"(?:19|20)\d\d([-/.])\d\d?\1\d\d?(?:t[\d:.z+-]*)?|\d\d?([-/.])\d\d?\2(?:19|20)\d\d"
                   r"|\d\d?:\d\d(?::\d\d)?(?:\.\d+)?|\d{1,3}(?:,\d{3})+(?:\.\d+)?|\w+://.*")
EDGES = "\"'`.,;:!?()[]{}<>*#$%&|="
LEAST_DIGITS = 5
MOST_DIGITS = 19
CARD_DIGITS = 14
NEAR = 60

LEAST_SUPPORT = 5
LEAST_TRUST = 0.9
UNKNOWN_SHARE = 0.25
ROUNDS = 3

SPAN = "struct<kind:string,start:int,end:int>"
TOKEN = "struct<kind:string,value:string,start:int,end:int,against:double,patterns:array<string>>"


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of ``local@domain``, looked for from each ``@``, so long runs cost little."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def addresses(text: str) -> Iterator[tuple[int, int]]:
    for run in DOTTED.finditer(text):
        if run.end() - run.start() >= 7:
            for found in ADDRESS.finditer(run[0]):
                # Longer numbers cannot be below 256 unless they begin with zeros.
                if all(int(part.lstrip("0")[:4] or 0) <= 255 for part in found[0].split(".")):
                    yield run.start() + found.start(), run.start() + found.end()


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def base_spans(text: str | None) -> list[tuple[int, int, int]]:
    """Start, kind number and end of all personal data found by form, in order."""
    if not text:
        return []
    found = [(start, 0, end) for start, end in emails(text)]
    found += [(start, 1, end) for start, end in addresses(text)]
    for match in DIGIT_GROUPS.finditer(text):
        if match.end() - match.start() >= 14:
            digits = NO_DIGIT.sub("", match[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((match.start(), 2, match.end()))
    for match in INTERNATIONAL.finditer(text):
        if 10 <= len(NO_DIGIT.sub("", match[0])) <= 15:
            found.append((match.start(), 3, match.end()))
    return sorted(found)


def shape(value: str) -> str:
    """Rough form of a token: with an ``@``, digits and signs only, or mixed."""
    if "@" in value:
        return "at"
    return "digits" if not any(map(str.isalpha, value)) else "mixed"


def apart(places: Iterator[tuple[int, int]], spans: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """Those of some places that overlap no span; both are in order."""
    ahead = iter([*spans, (maxsize, 0, maxsize)])
    begin, _, stop = next(ahead)
    for start, end in places:
        while stop <= start:
            begin, _, stop = next(ahead)
        if begin >= end:
            yield start, end


def digit_tokens(text: str) -> Iterator[tuple[int, int]]:
    """Tokens between blanks that hold a digit or an ``@``."""
    done = 0
    for match in POSSIBLE.finditer(text):
        start, done_before, done = match.start(), done, match.end()
        while start > done_before and not text[start - 1].isspace():
            start -= 1
        yield start, done


def group_rows(text: str) -> Iterator[tuple[int, int]]:
    """Digit groups with blanks between them that can be one number."""
    for match in GROUPS.finditer(text):
        if (" " in match[0] and LEAST_DIGITS <= len(NO_DIGIT.sub("", match[0])) <= MOST_DIGITS
                and not text[match.end():match.end() + 1].isalnum()):
            yield match.span()


def weight_against(value: str) -> float:
    """How much an unknown token counts against the patterns it stands in."""
    digits = NO_DIGIT.sub("", value)
    # A number as long as a card's would have been found if it were one.
    plain = OTHER.fullmatch(value) or len(digits) >= CARD_DIGITS and shape(value) == "digits"
    return 1.0 if plain else UNKNOWN_SHARE


def possible_identifiers(text: str | None, spans: list[tuple[int, int, int]]) -> list[dict]:
    """Found spans and other tokens like identifiers, with the patterns they stand in."""
    if not text:
        return []
    tokens = [(start, end, KINDS[kind], 0.0) for start, kind, end in spans]
    rows = list(apart(group_rows(text), spans))
    tokens += [(start, end, None, weight_against(text[start:end])) for start, end in rows]
    single = list(apart(digit_tokens(text), spans))
    alone = set(apart(single, [(start, 0, end) for start, end in rows]))
    for start, end in single:
        value = text[start:end].strip(EDGES)
        if value and ("@" in value or sum(map(str.isdigit, value)) >= LEAST_DIGITS):
            # A long group in a row may be a number of its own, but the row counts already.
            against = weight_against(value.lower()) if (start, end) in alone else 0.0
            start = text.index(value, start)
            tokens.append((start, start + len(value), None, against))
    found = []
    for start, end, kind, against in tokens:
        value = text[start:end].lower()
        before = WORD.findall(text[max(0, start - NEAR):start].lower())[-2:]
        after = WORD.findall(text[end:end + NEAR].lower())[:2]
        patterns = []
        if len(before) == 2:
            patterns.append(f"{before[0]} {before[1]} _")
        if len(after) == 2:
            patterns.append(f"_ {after[0]} {after[1]}")
        if before and after:
            patterns.append(f"{before[-1]} _ {after[0]}")
        patterns = [f"{shape(value)}|{pattern}" for pattern in patterns]
        found.append({"kind": kind, "value": sha256(value.encode()).hexdigest()[:32],
                      "start": start, "end": end, "against": against, "patterns": patterns})
    return found


def scan(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: its key, its spans by form and its possible identifiers.

    ``text_key`` tells texts apart, so rows with the same key do not mix.
    """
    source = docs.select(F.col(f"`{key}`").alias("key"), F.xxhash64(f"`{text}`").alias("text_key"),
                         F.col(f"`{text}`").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            spans, tokens = [], []
            for value in batch.column(2).to_pylist():
                found = base_spans(value)
                spans.append([{"kind": KINDS[k], "start": s, "end": e} for s, k, e in found])
                tokens.append(possible_identifiers(value, found))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(spans, SPANS_ARROW), pa.array(tokens, TOKENS_ARROW)],
                names=["key", "text_key", "spans", "tokens"])

    kind = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(run, f"key {kind}, text_key bigint, spans array<{SPAN}>, tokens array<{TOKEN}>")


SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
TOKENS_ARROW = pa.list_(pa.struct([
    ("kind", pa.string()), ("value", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
    ("against", pa.float64()), ("patterns", pa.list_(pa.string()))]))


def learn_identifiers(scanned: DataFrame, rounds: int = ROUNDS, least_support: int = LEAST_SUPPORT,
                      least_trust: float = LEAST_TRUST) -> DataFrame:
    """``value`` and ``kind`` of tokens that only their patterns give away."""
    tokens = scanned.select(F.explode("tokens").alias("t"))
    # One row per pattern and different token, so copies of a text add nothing.
    graph = stored(tokens.select("t.value", "t.kind", "t.against", F.explode("t.patterns").alias("pattern"))
                   .groupBy("pattern", "value").agg(F.min("kind").alias("seed"), F.max("against").alias("against")),
                   "identifier-patterns")
    learned = None
    for _ in range(rounds):
        sure = F.when(F.col("seed").isNotNull(), 1.0)
        known = graph if learned is None else graph.join(learned, "value", "left")
        if learned is not None:
            known = known.withColumns({"seed": F.coalesce("seed", "kind"), "sure": F.coalesce(sure, "trust")})
        else:
            known = known.withColumn("sure", sure)
        # Sums per kind; a pattern is trusted for the kind that outweighs all else in it.
        sums = [F.sum(F.when(F.col("seed") == k, F.col("sure")).otherwise(0.0)).alias(k) for k in KINDS]
        unknown = F.sum(F.when(F.col("seed").isNull(), F.col("against")).otherwise(0.0)).alias("unknown")
        best = F.greatest(*KINDS)
        trust = best / sum((F.col(k) for k in KINDS), F.col("unknown"))
        trusted = (known.groupBy("pattern").agg(unknown, *sums)
                   .where((best >= least_support) & (trust >= least_trust))
                   .select("pattern", trust.alias("trust"),
                           F.coalesce(*[F.when(F.col(k) == best, k) for k in KINDS]).alias("kind")))
        # A token is of a kind unless all of its trusted patterns are wrong.
        doubt = F.exp(F.sum(F.log(1.0 - F.least(F.col("trust"), F.lit(0.99)))))
        learned = stored(
            graph.where("seed is null").join(trusted, "pattern").groupBy("value", "kind")
            .agg((1 - doubt).alias("trust")).groupBy("value")
            .agg(F.max_by("kind", F.struct("trust", "kind")).alias("kind"), F.max("trust").alias("trust"))
            .where(F.col("trust") >= least_trust), "learned-identifiers")
    return learned.select("value", "kind")


def find_spans(scanned: DataFrame, learned: DataFrame) -> DataFrame:
    """Per scanned row ``key``, ``text_key``, ``spans`` by form and ``learned`` spans."""
    extra = (scanned.select("key", "text_key", F.explode("tokens").alias("t")).where("t.kind is null")
             .select("key", "text_key", "t.value", "t.start", "t.end").join(learned, "value")
             .groupBy("key", "text_key")
             .agg(F.collect_set(F.struct("kind", "start", "end")).alias("learned")))
    rows = scanned.select("key", "text_key", "spans")
    # A key may be null.
    same = rows["key"].eqNullSafe(extra["key"]) & (rows["text_key"] == extra["text_key"])
    return rows.join(extra, same, "left").select(
        rows["key"], rows["text_key"], "spans", F.coalesce("learned", F.array().cast(f"array<{SPAN}>")).alias("learned"))


def in_order(spans: F.Column) -> F.Column:
    """``kind:start:end`` of spans by start, then kind as listed, joined by commas."""
    places = F.array(*[F.lit(k) for k in KINDS])
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(places, s["kind"]).alias("place"),
        s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and digest by form, and all spans."""
    scanned = stored(scan(table(spark, data_dir, "documents")), "personal-data")
    found = find_spans(scanned, learn_identifiers(scanned))
    counts = [F.size(F.array_remove(F.transform("spans", lambda s: s["kind"] == F.lit(kind)), F.lit(False)))
              .cast("bigint").alias(f"n_{kind}") for kind in KINDS]
    return found.select(F.col("key").alias("doc_id"), *counts,
                        F.sha2(in_order(F.col("spans")), 256).alias("base_sha256"),
                        in_order(F.concat("spans", "learned")).alias("spans"),
                        F.size("learned").cast("bigint").alias("n_learned"))


def redact(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Replace personal data in the text column by its kind in brackets.

    Other columns stay as they are, whatever their names; a null text stays
    null. Rows without a key are treated like all others.
    """
    scanned = stored(scan(docs, text, key), "personal-data")
    extra = (find_spans(scanned, learn_identifiers(scanned)).where(F.size("learned") > 0)
             .select("key", "text_key", "learned").distinct())
    others = [c for c in docs.columns if c != text]
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("others"),
                         F.col(f"`{text}`").alias("text"), F.col(f"`{key}`").alias("own_key"))
    same = packed["own_key"].eqNullSafe(extra["key"]) & (F.xxhash64(packed["text"]) == extra["text_key"])
    joined = packed.join(extra, same, "left").select("others", "text", "learned")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = [without_spans(value, learned) for value, learned in
                     zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["others", "text"])

    hidden = joined.mapInArrow(run, joined.drop("learned").schema)
    return hidden.select(*[F.col("text").alias(c) if c == text else F.col(f"others.`{c}`") for c in docs.columns])


def without_spans(text: str | None, learned: list[dict] | None) -> str | None:
    """A text with all of its spans replaced; overlapping ones become one."""
    spans = base_spans(text) + [(s["start"], KINDS.index(s["kind"]), s["end"]) for s in learned or ()]
    if not spans:
        return text
    parts, done = [], 0
    for start, kind, end in sorted(spans):
        if start >= done:
            parts += [text[done:start], f"[{KINDS[kind].upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])
