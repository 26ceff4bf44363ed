"""Personal data in texts, and the words that would give it away after it is masked.

E-mail addresses, IP addresses, card numbers and phone numbers are found by pattern. Masking them is not enough if
other words of the document point to the same person: a name that stands next to one address again and again reveals
the address. The corpus tells how strongly. For a protected value c and a word t, pointwise mutual information
measures how much t says about c; as a share of c's own information it is 1 if t only ever occurs with c. Words above a
threshold are generalised in the documents that hold the value.

Co-occurrence counts different surroundings, not documents, so copies of one text are no evidence.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.session import scratch_path

KINDS = ("email", "ip", "card", "phone")
TERM = "term"

#: Words on either side of a protected value that count as its surroundings.
CONTEXT_WORDS = 8
#: Different surroundings in which a word must stand with a value to be judged at all.
LEAST_CONTEXTS = 3
#: Share of a value's information that a word may reveal.
MAX_DISCLOSURE = 0.8

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never starts inside a run of digits, as an earlier one takes the whole run.
_IP = re.compile(r"(?<![0-9])[0-9]++\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[^\W\d_]{3,}")
_NOT_DIGIT = re.compile(r"[^0-9]")

Span = tuple[int, int, str]


def emails(text: str) -> Iterator[Span]:
    """Addresses from left to right; each @ is extended to both sides, so long runs of letters cost no rescans."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (found := _DOMAIN.match(text, at)):
            done = found.end()
            yield start, done, "email"
        at = text.find("@", max(at + 1, done))


def passes_luhn(digits: str) -> bool:
    """Check digit rule of payment cards: every second digit from the right counts double."""
    total = sum(int(x) for x in digits[::-2]) + sum(sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return total % 10 == 0


def personal_spans(text: str | None) -> list[Span]:
    """(start, end, kind) in code points, by start and then kind; kinds may overlap. A null text has none."""
    text = text or ""
    found = list(emails(text))
    for match in _IP.finditer(text):
        if all(len(x.lstrip("0")) <= 3 and int(x[-4:]) <= 255 for x in match[0].split(".")):
            found.append((*match.span(), "ip"))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 12:
            digits = _NOT_DIGIT.sub("", match[0])
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((*match.span(), "card"))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGIT.sub("", match[0])) <= 15:
                found.append((*match.span(), "phone"))
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def value_of(text: str, span: Span) -> str:
    """A protected value without the separators it happens to be written with."""
    start, end, kind = span
    written = text[start:end]
    return f"{kind}:{written.lower() if kind in ('email', 'ip') else _NOT_DIGIT.sub('', written)}"


def covered(spans: list[Span]) -> list[Span]:
    """Overlapping spans joined; the first one names the kind."""
    out: list[Span] = []
    for start, end, kind in sorted(spans):
        if out and start < out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]), out[-1][2])
        else:
            out.append((start, end, kind))
    return out


def whole_words(text: str, at: int, step: int, words: int) -> list[str]:
    """The ``words`` words before a place in ``text`` (``step`` -1) or after it (1), as far as there are any."""
    reach = 20 * words
    while True:
        start, end = (max(0, at - reach), at) if step < 0 else (at, min(len(text), at + reach))
        found = text[start:end].split()
        # The outermost word may be cut, unless the text ends there.
        if len(found) > words or (start == 0 if step < 0 else end == len(text)):
            return found[-words:] if step < 0 else found[:words]
        reach *= 2


def words_beside(text: str, span: Span, words: int = CONTEXT_WORDS) -> list[str]:
    """Lower-case words next to a span, nearest first on each side; other white-space-free text between is skipped."""
    left, right = whole_words(text, span[0], -1, words), whole_words(text, span[1], 1, words)
    return [x for part in (*left, *right) if "@" not in part for x in _WORD.findall(part.lower())]


def revealing_terms(
    docs: DataFrame,
    least_contexts: int = LEAST_CONTEXTS,
    max_disclosure: float = MAX_DISCLOSURE,
) -> DataFrame:
    """(value, term, disclosure) for words that reveal more than ``max_disclosure`` of a protected value."""

    def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = set()
            for text in batch["text"]:
                for span in personal_spans(text):
                    terms = words_beside(text, span)
                    context = hashlib.sha256(" ".join(terms).encode()).hexdigest()[:16]
                    rows.update((value_of(text, span), term, context) for term in terms)
            yield pd.DataFrame(list(rows), columns=["value", "term", "context"], dtype=str)

    spark = docs.sparkSession
    seen = docs.select(F.col("text").cast("string")).mapInPandas(contexts, "value string, term string, context string")
    seen = seen.distinct().checkpoint()
    pairs = seen.groupBy("value", "term").agg(F.count("*").alias("together")).where(F.col("together") >= least_contexts)
    around = seen.groupBy("term").agg(F.count("*").alias("around"))
    # The value occurs at least as often as its most frequent companion.
    values = pairs.groupBy("value").agg(F.max("together").alias("times"))
    total = F.lit(float(max(docs.count(), 2)))

    def disclosure(frequency: Column) -> Column:
        mutual = F.log(total * F.col("together") / (F.col("times") * frequency))
        return mutual / F.greatest(F.log(total / F.col("times")), F.lit(1e-9))

    # A word that stands with many values, as every common word does, is ruled out before documents are searched for it.
    # Stored, so that Spark knows the size of what is left when it chooses how to join it with all words.
    path = scratch_path(spark, "privacy-terms")
    likely = pairs.join(values, "value").join(around, "term").where(disclosure(F.col("around")) > max_disclosure)
    likely.select("value", "term", "together", "times", "around").write.parquet(path)
    pairs = spark.read.schema("value string, term string, together long, times long, around long").parquet(path)
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}{3,})"), F.lit(1)))
    used = docs.select(F.explode(words).alias("term")).join(pairs.select("term").distinct(), "term")
    frequency = used.groupBy("term").agg(F.count("*").alias("documents"))
    share = disclosure(F.greatest("documents", "around"))
    return pairs.join(frequency, "term").select("value", "term", share.alias("disclosure")).where(
        F.col("disclosure") > max_disclosure
    )


def values_in(text: str | None) -> list[str]:
    """The protected values that a text holds, each once."""
    return sorted({value_of(text, span) for span in personal_spans(text)})


def spans_with_terms(text: str | None, terms: list[str] | None) -> list[Span]:
    """Personal data in a text, and the words among ``terms`` outside of it."""
    spans = personal_spans(text)
    if terms is not None and len(terms):
        told, taken = set(terms), covered(spans)
        for match in _WORD.finditer(text):
            if match[0].lower() in told and not any(a < match.end() and match.start() < b for a, b, _ in taken):
                spans.append((*match.span(), TERM))
    return sorted(spans, key=lambda x: (x[0], (*KINDS, TERM).index(x[2])))


def mask(text: str | None, spans: list[Span]) -> str | None:
    """Replace each span by its kind in square brackets."""
    if not text or not spans:
        return text
    out, done = [], 0
    for start, end, kind in covered(spans):
        out += [text[done:start], f"[{kind.upper()}]"]
        done = end
    return "".join([*out, text[done:]])


def told_terms(texts: DataFrame, revealing: DataFrame) -> DataFrame:
    """(digest, terms) for each text that holds a value which some of the corpus's words reveal; stored once.

    What a text's values are revealed by depends on the text alone, so copies share one row.
    """
    held = texts.select("digest", F.explode(F.udf(values_in, "array<string>", useArrow=True)("text")).alias("value")).distinct()
    told = held.join(revealing.select("value", "term"), "value").groupBy("digest").agg(F.collect_set("term").alias("terms"))
    path = scratch_path(texts.sparkSession, "privacy-told")
    told.write.parquet(path)
    return texts.sparkSession.read.schema("digest string, terms array<string>").parquet(path)


def mark(docs: DataFrame, revealing: DataFrame, masked: bool = False) -> DataFrame:
    """Add ``spans``, an array of (start, end, kind): personal data, and words that reveal it where it occurs.

    With ``masked``, ``text`` is masked instead and no column added. ``revealing`` has the pairs (value, term), of any
    number: they are joined to the texts that hold their value. Other columns stay; a column ``spans`` is replaced.
    """
    text = F.col("text").cast("string")
    # The document travels as one column, so that none of its names can clash.
    rows = docs.select(F.struct("*").alias("row"), text.alias("text"), F.sha2(text.cast("binary"), 256).alias("digest"))
    found = rows.join(told_terms(rows.select("text", "digest"), revealing), "digest", "left")
    if masked:
        new = F.udf(lambda text, terms: mask(text, spans_with_terms(text, terms)), "string", useArrow=True)
    else:
        new = F.udf(spans_with_terms, "array<struct<start:int,end:int,kind:string>>", useArrow=True)
    return found.select(F.col("row").withField("text" if masked else "spans", new("text", "terms")).alias("row")).select("row.*")


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data and revealing words masked in ``text``; all rows and other columns stay."""
    return mark(docs, revealing_terms(docs), masked=True)


def personal_data_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and spans of the personal data in every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ","
    )
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda x: x["kind"] != TERM)
    return mark(docs, revealing_terms(docs)).select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
