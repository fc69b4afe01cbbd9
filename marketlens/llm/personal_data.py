"""Find personal data: fixed patterns as seeds, and identifiers that appear in the same contexts.

The fixed patterns find addresses, IP addresses, card and phone numbers.  The two words before
a finding form a lexical pattern.  Patterns that introduce several different identifiers are looked up in all texts, and
whatever follows them is noted, numbers in groups and ordinary words included.  Patterns and strings make a graph, on which
confidence spreads until it settles: a pattern is as good as the share of known identifiers among the strings that it
introduces, and a string is as good as its patterns together.  Ordinary words tell against their pattern, but are never trusted themselves.
What else follows a confident pattern is personal data too.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.spans import Span, in_order, touching
from marketlens.llm.texts import in_slices, map_texts
from marketlens.session import compact_checkpoint, scratch_path

KINDS = ("email", "ip", "card", "phone")
_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
_AT = re.compile("@")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")

_CONTEXT = re.compile(r"[^\W\d_]+|[:=#]")
_GAP = re.compile(r"[^\w\n+(@]*")
# digits in groups, perhaps after two capitals, or anything up to a blank
_GROUPED = re.compile(r"[+(]?(?:[A-Z]{2})?[0-9]+(?:[\x20().-]{1,2}[0-9]+)*")
_UNBROKEN = re.compile(r"[\w@+(][\w.%+@/-]*")
# a joint inside, or four digits, in a string of four characters or more
_IDENTIFIER = re.compile(r"(?=.{4}).*(?:[._@+/-]|(?:[0-9].*){4})", re.DOTALL)
_PATTERN_BITS = 1 << 18  # of the table that tells a task which patterns to look for


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> list[Span]:
    # from sign to sign, so that long words cost no more than their length
    found, done = [], 0
    for at in _AT.finditer(text):
        start = at.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if done <= start < at.start() and (domain := _DOMAIN.match(text, at.end())):
            found.append(("email", start, domain.end()))
            done = domain.end()
    return found


def pattern_spans(text: str | None) -> list[Span]:
    """What the fixed patterns find, in order; none for null."""
    text = text or ""
    found = _emails(text)
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append(("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        digits = _NO_DIGIT.sub("", m[0])
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", m.start(), m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= len(_NO_DIGIT.sub("", m[0])) <= 15:
            found.append(("phone", m.start(), m.end()))
    return in_order(found, KINDS)


def context(text: str, start: int) -> str:
    """The last two words or signs before ``start``, on its line; empty without any word."""
    words = _CONTEXT.findall(text[max(0, start - 60):start].rpartition("\n")[2].lower())[-2:]
    return " ".join(words) if any(w.isalpha() for w in words) else ""


def followers(text: str, sought: bytes, known: list[Span]) -> list[tuple[str, str, int, int]]:
    """Pattern, string, start and end of whatever follows a pattern marked in ``sought``, known spans aside.

    The start is -1 for an ordinary word."""
    found, touches, before = [], touching(known), None
    for word in _CONTEXT.finditer(text):
        if before is not None and text.find("\n", before.end(), word.start()) >= 0:
            before = None
        last, before = before, word
        pattern = f"{last[0]} {word[0]}".lower() if last else word[0].lower()
        if not sought[crc32(pattern.encode()) % _PATTERN_BITS]:
            continue
        start = _GAP.match(text, word.end()).end()
        end = max((m.end() for m in (_GROUPED.match(text, start), _UNBROKEN.match(text, start)) if m), default=start)
        end = start + len(text[start:end].rstrip("._%+@/-("))
        if start < end and start - word.end() <= 40 and not touches(start, end):
            found.append((pattern, text[start:end].lower(), start if _IDENTIFIER.match(text, start, end) else -1, end))
    return found


def _scan(text: str | None):
    """The fixed patterns' findings, and the context and string of each."""
    text = text or ""
    base = pattern_spans(text)
    columns = list(zip(*base)) or [(), (), ()]
    return *columns, [context(text, start) for _, start, _ in base], [text[start:end].lower() for _, start, end in base]


_SCANNED = {"kind": "array<string>", "start": "array<bigint>", "end": "array<bigint>", "pattern": "array<string>", "string": "array<string>"}


def score_patterns(mentions: DataFrame, ordinary: DataFrame, least_known: float = 3.0, settled: float = 0.001) -> DataFrame:
    """Confidence of each ``pattern`` for each ``kind``, spread over the pattern-string graph until it settles.

    ``mentions`` has ``pattern``, ``string`` and ``kind`` (empty: not known), ``ordinary`` how many words that are no
    identifiers follow a ``pattern``.  Repeated mentions count once, so copied documents lend a pattern no weight.  A pattern needs ``least_known``
    different identifiers, by their confidence, to count at all.  Confidence only ever grows, so the rounds end.
    """
    edges = compact_checkpoint(mentions.groupBy("pattern", "string").agg(F.max("kind").alias("seed")), mentions.count())
    followed = edges.select("pattern", F.lit(1).cast("bigint").alias("ordinary")).unionByName(ordinary)
    most = followed.count()  # rows of the tables below, at about the most
    sizes = compact_checkpoint(followed.groupBy("pattern").agg(F.sum("ordinary").alias("strings")), most)
    seeds = edges.filter("seed != ''").select("string", F.col("seed").alias("kind"), F.lit(1.0).alias("trust")).distinct()
    trusted, total = seeds, -1.0
    while True:
        known = edges.join(trusted, "string").groupBy("pattern", "kind").agg(F.sum("trust").alias("known"))
        patterns = compact_checkpoint(known.filter(F.col("known") >= least_known).join(sizes, "pattern").select(
            "pattern", "kind", (F.col("known") / (F.col("strings") + 1)).alias("confidence")), most)
        sums = patterns.agg(F.sum("confidence").alias("total"), F.count("*").alias("n")).first()
        if not sums["n"] or sums["total"] - total <= settled * sums["n"]:
            return patterns
        total = sums["total"]
        doubt = F.exp(F.sum(F.log(1 - F.col("confidence"))))
        found = edges.filter("seed = ''").join(patterns, "pattern").groupBy("string", "kind").agg((1 - doubt).alias("trust"))
        trusted = seeds.unionByName(found)


def _search(boxed: DataFrame, threshold: float, keep_text: bool) -> DataFrame:
    """``boxed`` (``row``, ``text``) with ``base`` and ``spans``; without ``text`` unless it is kept."""
    spark = boxed.sparkSession
    path = scratch_path(spark, "personal-data")
    # read several times below, and the row ids must stay as they are
    map_texts(boxed, lambda: _scan, _SCANNED).withColumn("id", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    seeds = rows.select(F.explode(F.arrays_zip("kind", "pattern", "string")).alias("m")).select("m.*").filter("pattern != ''").distinct()
    induced = compact_checkpoint(
        seeds.groupBy("pattern").agg(F.count_distinct("string").alias("n")).filter("n >= 3").select("pattern"),
        rows.agg(F.sum(F.size("kind"))).first()[0] or 0)
    # a table of fixed size, however many patterns there are; what it lets through by chance is joined away
    sought = bytearray(_PATTERN_BITS)
    for r in induced.select((F.crc32("pattern") % _PATTERN_BITS).alias("bit")).distinct().collect():
        sought[r["bit"]] = 1
    sought = bytes(sought)

    def follow(parts):
        """Possible identifiers one by one, and for each pattern how many ordinary words follow it."""
        for part in parts:
            found, words = [], Counter()
            for row, text, *spans in zip(*(c.to_pylist() for c in part.columns)):
                for pattern, string_, start, end in followers(text or "", sought, list(zip(*spans))):
                    if start < 0:
                        words[pattern] += 1
                    else:
                        found.append((row, pattern, string_, start, end, 0))
            found += [(None, pattern, None, None, None, n) for pattern, n in words.items()]
            columns = list(zip(*found)) or [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()))],
                                             names=["id", "pattern", "string", "start", "end", "ordinary"])

    noted = rows.select("id", "text", "kind", "start", "end").mapInArrow(
        in_slices(follow), "id bigint, pattern string, string string, start bigint, end bigint, ordinary bigint")
    # most rows only count words; these are summed before anything is kept
    noted = noted.groupBy("id", "pattern", "string", "start", "end").agg(F.sum("ordinary").alias("ordinary")).join(induced, "pattern").checkpoint()
    mentions = noted.filter("id IS NOT NULL")
    every = seeds.join(induced, "pattern").unionByName(mentions.select(F.lit("").alias("kind"), "pattern", "string"))
    best = score_patterns(every, noted.filter("id IS NULL").select("pattern", "ordinary")).filter(F.col("confidence") >= threshold).groupBy("pattern").agg(F.max_by("kind", F.struct("confidence", "kind")).alias("kind"))
    more = mentions.join(best, "pattern").groupBy("id").agg(
        F.collect_set(F.struct("kind", "start", "end")).alias("more"))
    base = F.arrays_zip("kind", "start", "end")
    found = rows.select("id", "row", *(["text"] if keep_text else []), base.alias("base")).join(more, "id", "left").drop("id")
    return found.withColumn("spans", F.when(F.col("more").isNull(), F.col("base")).otherwise(F.concat("base", "more"))).drop("more")


def find(docs: DataFrame, keep: list[str], threshold: float = 0.6) -> DataFrame:
    """``keep`` columns of ``docs`` with ``base`` and ``spans``: arrays of (kind, start, end).

    ``base`` holds what the fixed patterns find in the whole ``text``, ``spans`` that and what
    confident contexts add, in no order.  Null and empty texts have none.  Rows may repeat; each
    is searched by itself.  The two new columns replace others of those names.
    """
    boxed = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), "text")
    return _search(boxed, threshold, keep_text=False).select(
        *[F.col(f"row.`{c}`") for c in keep if c.lower() not in ("base", "spans")], "base", "spans")


def _masked(text: str | None, spans: list[dict] | None) -> tuple[str | None]:
    if not spans:
        return (text,)
    parts, done = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= done:
            parts += [text[done:span["start"]], f"<{span['kind']}>"]
        done = max(done, span["end"])
    return ("".join(parts) + text[done:],)


def mask(docs: DataFrame, threshold: float = 0.6) -> DataFrame:
    """``docs`` with every span found in ``text`` replaced by its kind in angle brackets."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    boxed = docs.select(F.struct(F.lit(0).alias("__none"), *others).alias("row"), "text")
    found = _search(boxed, threshold, keep_text=True)
    masked = map_texts(found, lambda: _masked, {"text": "string"}, inputs=("text", "spans"), drop=("base", "spans"))
    return masked.select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])
