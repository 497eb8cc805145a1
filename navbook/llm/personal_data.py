"""Personal data in texts: base formats, and identifiers found by their context.

Base formats (e-mail, IPv4 address, payment card, international phone number) are
certain: every match is reported. They are also the seeds of a bootstrapped search
for identifiers that the formats miss, such as a phone number without its country
code or an e-mail address written with "(at)":

1. the words in front of an identifier form a pattern ("call me at");
2. patterns and identifiers form a graph; in each round a pattern earns the mean
   score of the identifiers it introduces, and an identifier that is not a seed
   earns the score of its best pattern;
3. an identifier-like string after a trusted pattern is personal data.

Spark keeps the graph as tables and scores it with joins and sums.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navbook.session import written

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
# A pattern needs this score to be trusted, and each pattern starts with DOUBT
# identifiers that are none, so that a few chance finds earn no trust.
TRUSTED = 0.8
DOUBT = 1.0

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits alone, or four with dots between; taking a lone run whole keeps
# the search linear in texts that are nothing but digits.
DOTTED = re.compile(r"([0-9]++)(?:\.([0-9]++)\.([0-9]++)\.([0-9]++))?")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

NUMBER_LIKE = re.compile(r"(?<!\w)\(?[0-9](?:[ ().-]{0,2}[0-9]){6,18}(?!\w)")
SPELLED_EMAIL = re.compile(r"[\w.+-]{1,64} ?[(\[]at[)\]] ?[\w-]{1,64}(?: ?(?:\.|[(\[]dot[)\]]) ?[\w-]{1,64}){1,8}")
LAST_WORDS = re.compile(r"(\S+)?[ \t]+(\S+)[ \t]*$")
CONTEXT_CHARS = 80

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[Span]:
    """As the leftmost matches of local part, @ and dotted host; linear in the text."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        host = HOST.match(text, at + 1) if start < at else None
        if host:
            free = host.end()
            yield "email", start, free
        at = text.find("@", max(at + 1, free))


def _is_card(digits: str) -> bool:
    """13 to 19 digits whose Luhn sum ends in 0."""
    if not 13 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def base_spans(text: str) -> list[Span]:
    """Certain personal data as (kind, start, end) in code points, by kind, then start."""
    spans = list(_emails(text))
    if DIGIT.search(text):
        for m in DOTTED.finditer(text):
            if m[4] and all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m.groups()):
                spans.append(("ip", *m.span()))
        for m in CARD.finditer(text):
            if _is_card(re.sub("[ -]", "", m[0])):
                spans.append(("card", *m.span()))
        for m in PHONE.finditer(text):
            if 9 <= len(DIGIT.findall(m[0])) <= 15:
                spans.append(("phone", *m.span()))
    return spans


def possible_spans(text: str, known: list[Span]) -> list[Span]:
    """Identifier-like strings that do not touch a known span."""
    found: list[Span] = []
    if "at)" in text or "at]" in text:
        found += [("email", *m.span()) for m in SPELLED_EMAIL.finditer(text)]
    if DIGIT.search(text):
        for m in NUMBER_LIKE.finditer(text):
            found.append(("card" if len(DIGIT.findall(m[0])) >= 13 else "phone", *m.span()))
    taken = sorted((start, end) for _, start, end in known)
    free: list[Span] = []
    for kind, start, end in sorted(found, key=lambda span: span[1:]):
        while taken and taken[0][1] <= start:
            taken.pop(0)
        if not taken or taken[0][0] >= end:
            free.append((kind, start, end))
            taken.insert(0, (start, end))
    return free


def contexts(text: str, start: int) -> list[str]:
    """Patterns in front of a position: the last word, and the last two, on its line."""
    before = text[max(0, start - CONTEXT_CHARS) : start].rsplit("\n", 1)[-1].lower()
    words = LAST_WORDS.search(" " + before)
    if not words or DIGIT.search(words[2]):
        return []
    return [words[2]] + ([f"{words[1]} {words[2]}"] if words[1] else [])


MENTION = "kind string, start int, end int, seed boolean, identifier string, patterns array<string>"


def find_mentions(texts: pa.Array) -> pa.Array:
    """Per text, its base spans and identifier-like strings with their patterns."""
    kind = pa.struct([
        ("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("seed", pa.bool_()),
        ("identifier", pa.string()), ("patterns", pa.list_(pa.string())),
    ])
    rows = []
    for value in texts:
        text = value.as_py() or ""
        seeds = base_spans(text)
        rows.append([
            {"kind": k, "start": a, "end": b, "seed": seed, "identifier": text[a:b], "patterns": contexts(text, a)}
            for spans, seed in ((seeds, True), (possible_spans(text, seeds), False))
            for k, a, b in spans
        ])
    return pa.array(rows, pa.list_(kind))


def mentions(docs: DataFrame, text_col: str) -> DataFrame:
    """``docs`` with a column ``mentions`` (see MENTION) of each text."""
    fields = ", ".join(part.replace(" ", ":", 1) for part in MENTION.split(", "))
    # Not deterministic, to Spark: otherwise each use of the column would search again.
    find = F.arrow_udf(find_mentions, f"array<struct<{fields}>>").asNondeterministic()
    return docs.withColumn("mentions", find(text_col))


def trusted_patterns(found: DataFrame) -> DataFrame:
    """Patterns that introduce personal data: (kind, pattern), scored over ``found.mentions``."""
    edges = (
        found.select(F.inline("mentions"))
        .select("kind", "seed", F.xxhash64("identifier").alias("identifier"), F.explode("patterns").alias("pattern"))
        .groupBy("kind", "pattern", "identifier").agg(F.max("seed").alias("seed"))
    )
    # Only patterns that introduce a seed of their kind can earn a score first-hand.
    edges = written(edges, "patterns").withColumn("score", F.col("seed").cast("double"))
    for turn in range(ROUNDS):
        patterns = edges.groupBy("kind", "pattern").agg(
            (F.sum("score") / (F.count("*") + F.lit(DOUBT))).alias("trust")
        )
        if turn == ROUNDS - 1:
            return patterns.where(F.col("trust") >= TRUSTED).select("kind", "pattern")
        best = edges.drop("score").join(patterns, ["kind", "pattern"]).groupBy("kind", "identifier").agg(
            F.greatest(F.max("trust"), F.max(F.col("seed").cast("double"))).alias("score")
        )
        edges = edges.drop("score").join(best, ["kind", "identifier"])


def discovered(found: DataFrame) -> DataFrame:
    """Spans after trusted patterns, one row per text: (digest, more).

    ``found`` has ``digest``, a hash of the text, and ``mentions``. Copies of a text
    share one row.
    """
    open_spans = (
        found.select("digest", F.filter("mentions", lambda m: ~m.seed).alias("mentions"))
        .where(F.size("mentions") > 0).dropDuplicates(["digest"])
        .select("digest", F.inline("mentions"))
        .select("digest", "kind", "start", "end", F.explode("patterns").alias("pattern"))
    )
    return (
        open_spans.join(trusted_patterns(found), ["kind", "pattern"])
        .groupBy("digest").agg(F.collect_set(F.struct("kind", "start", "end")).alias("more"))
    )


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data in every document: (doc_id, base, spans).

    ``base`` has the certain formats; ``spans`` adds what context reveals. Both list
    (kind, start, end) in code points, ordered by kind (as in KINDS), then start. A
    NULL text has none; repeated rows each get their row.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    found = mentions(texts, "text").select("doc_id", F.sha2("text", 256).alias("digest"), "mentions")
    found = written(found, "mentions")
    return _ordered(found.join(discovered(found), "digest", "left")).select("doc_id", "base", "spans")


def _ordered(found: DataFrame) -> DataFrame:
    """Split ``mentions`` and ``more`` into the ordered arrays ``base`` and ``spans``."""
    place = F.create_map(*(F.lit(x) for k, kind in enumerate(KINDS) for x in (kind, k)))
    base = F.transform(F.filter("mentions", lambda m: m.seed), lambda m: F.struct(m.kind, m.start, m.end))
    more = F.coalesce("more", F.array().cast("array<struct<kind:string,start:int,end:int>>"))

    def in_order(spans):
        keyed = F.transform(spans, lambda s: F.struct(place[s.kind].alias("at"), s.start.alias("start"), s.alias("span")))
        return F.transform(F.array_sort(keyed), lambda s: s.span)

    return found.withColumns({"base": in_order(base), "spans": in_order(F.concat(base, more))})


def mask(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in brackets.

    Other columns, and texts without personal data, stay as they are. Where spans
    overlap, the first one's kind stands for all.
    """
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = mentions(rows, "text").withColumn("digest", F.sha2("text", 256))
    found = written(rows.where(F.size("mentions") > 0).select("digest", "mentions"), "mentions")
    more = discovered(found)
    masked = _ordered(rows.join(more, "digest", "left"))
    text = F.when(F.size("spans") > 0, F.arrow_udf(replace_spans, "string")("text", "spans"))
    text = text.otherwise(F.col(f"row.{text_col}"))
    return masked.select(*(text.alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns))


def replace_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Texts with every span replaced by [KIND]."""
    done = []
    for value, found in zip(texts, spans):
        text, parts, free = value.as_py(), [], 0
        for span in sorted(found.as_py() or [], key=lambda s: (s["start"], -s["end"])):
            if span["start"] >= free:
                parts += [text[free : span["start"]], f"[{span['kind'].upper()}]"]
            free = max(free, span["end"])
        done.append("".join(parts) + text[free:])
    return pa.array(done, pa.string())
