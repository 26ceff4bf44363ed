"""Fixed phrases of a corpus: word sequences that occur far more often than their parts suggest.

Phrases are counted by dynamic itemset counting. The corpus is dealt into shards, which are scanned again and again in
turn. Counting starts with single words. As soon as both parts of a longer phrase, all but its last word and all but
its first, have been seen often enough, the phrase itself is counted from the next shard on, until each shard has been
scanned once for it. Long phrases are thus counted while shorter ones still are, and no phrase is counted whose parts
are rare.

Tasks learn which phrases to count from a table of fixed size: for each hash of a phrase, the scan since which it is
known to be frequent. Phrases that share a hash may be counted needlessly, or from an earlier scan on, but always for
exactly one cycle, so all counts are exact.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlife.session import scratch_path

LONGEST = 4
LEAST_COUNT = 30
SHARDS = 3
#: A phrase is dropped if a longer one that contains it has this many percent of its occurrences.
CONTAINED_PERCENT = 80
SCORE_UNIT = 1_000_000
TOP = 2000
NO_LANG = "und"

#: Words of one language that are numbered and counted together.
BLOCK_WORDS = 1_000_000
#: The table of frequent phrases has 2 to this power entries of one byte.
TABLE_BITS = 24
NEVER = 255
ROWS_PER_BATCH = 200_000

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_SPACED = bytes.maketrans(_BREAKS + b"\t", b"." * len(_BREAKS) + b" ")

BLOCK_COLUMNS = "lang string, words long, codes binary, vocabulary string, shard int"
COUNT_COLUMNS = "lang string, phrase string, words int, bucket int, n long"


def tokens_of(text: str | None) -> list[bytes]:
    """Words with A-Z in lower case, and a full stop for each break between pieces and at the end."""
    return (text or "").encode().lower().translate(_SPACED).replace(b".", b" . ").split() + [b"."]


def write_blocks(docs: DataFrame, path: str, shards: int, block_words: int = BLOCK_WORDS) -> None:
    """Store the words of all texts as numbered blocks of one language each, dealt into ``shards`` folders.

    In ``codes``, 0 is a break and other numbers count the block's ``vocabulary`` from 1.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = count(TaskContext.get().partitionId())
        held: dict[str, tuple[defaultdict, list[np.ndarray]]] = {}
        sizes: Counter[str] = Counter()

        def block(lang: str) -> pa.RecordBatch:
            numbers, parts = held.pop(lang)
            del sizes[lang]
            codes = np.concatenate(parts)
            row = (lang, int(np.count_nonzero(codes)), codes.tobytes(), b".".join(list(numbers)[1:]).decode(), next(turn) % shards)
            return pa.RecordBatch.from_arrays(
                [pa.array([x], kind) for x, kind in zip(row, (pa.string(), pa.int64(), pa.binary(), pa.string(), pa.int32()), strict=True)],
                ["lang", "words", "codes", "vocabulary", "shard"],
            )

        for batch in batches:
            for lang, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if lang not in held:
                    held[lang] = defaultdict(count().__next__), []
                    held[lang][0][b"."]
                numbers, parts = held[lang]
                tokens = tokens_of(text)
                parts.append(np.fromiter(map(numbers.__getitem__, tokens), np.int32, len(tokens)))
                sizes[lang] += len(tokens)
                if sizes[lang] >= block_words:
                    yield block(lang)
        for lang in list(held):
            yield block(lang)

    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANG)).alias("lang"), F.col("text").cast("string"))
    rows.mapInArrow(blocks, BLOCK_COLUMNS).write.partitionBy("shard").parquet(path)


def numbered(codes: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """A number for each phrase of ``length`` words that starts at ``at``, the same only for the same words."""
    numbers = codes[at].astype(np.int64)
    for k in range(1, length):
        if k > 1:
            numbers = np.unique(numbers, return_inverse=True)[1]
        numbers = numbers << 32 | codes[at + k]
    return numbers


def count_block(
    lang: str, codes: np.ndarray, vocabulary: str, since: np.ndarray, scan: int, shards: int, longest: int = LONGEST
) -> Iterator[tuple[np.ndarray, int, np.ndarray, np.ndarray]]:
    """(phrases, words in each, table entries, counts) of the phrases that this scan counts, by length.

    ``since`` has for each table entry the scan from which its phrases are known to be frequent.
    """
    words = np.array(["", *vocabulary.split(".")], object)
    shift = np.uint64(64 - since.size.bit_length() + 1)
    by_word = pd.util.hash_array(words, categorize=False) ^ pd.util.hash_array(np.array([lang], object))[0]
    single = by_word[codes]
    if scan < shards:
        counts = np.bincount(codes, minlength=len(words))
        used = np.flatnonzero(counts[1:]) + 1
        yield words[used], 1, by_word[used] >> shift, counts[used]
    mixed = single
    # Nothing that holds a break is ever frequent.
    known = np.where(codes == 0, np.uint8(NEVER), since[mixed >> shift])
    for length in range(2, longest + 1):
        start = np.maximum(known[:-1], known[1:])
        mixed = (mixed[:-1] ^ (mixed[:-1] >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + single[length - 1 :]
        at = np.flatnonzero((start <= scan) & (scan < start.astype(np.int16) + shards))
        if len(at):
            _, first, counts = np.unique(numbered(codes, at, length), return_index=True, return_counts=True)
            at = at[first]
            phrases = words[codes[at]]
            for k in range(1, length):
                phrases = phrases + " " + words[codes[at + k]]
            yield phrases, length, mixed[at] >> shift, counts
        # An entry can be older than the phrase's own words, as others share it.
        known = np.maximum(start, since[mixed >> shift])


def scan_shard(blocks: DataFrame, since: np.ndarray, scan: int, shards: int) -> DataFrame:
    """Counts of one scan, by block; ``since`` is sent to each worker, and its size does not depend on the corpus."""
    # Mostly unused entries, so packed it takes little room on the workers' disks.
    packed = blocks.sparkSession.sparkContext.broadcast(zlib.compress(since, 1))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.frombuffer(zlib.decompress(packed.value), np.uint8)
        for batch in batches:
            for lang, codes, vocabulary in zip(*batch.columns, strict=True):
                codes = np.frombuffer(codes.as_buffer(), np.int32)
                for phrases, words, bucket, n in count_block(lang.as_py(), codes, vocabulary.as_py(), table, scan, shards):
                    for i in range(0, len(phrases), ROWS_PER_BATCH):
                        part = slice(i, i + ROWS_PER_BATCH)
                        size = len(phrases[part])
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array([lang.as_py()] * size, pa.string()),
                                pa.array(phrases[part], pa.string()),
                                pa.array(np.full(size, words, np.int32)),
                                pa.array(bucket[part].astype(np.int32)),
                                pa.array(n[part].astype(np.int64)),
                            ],
                            ["lang", "phrase", "words", "bucket", "n"],
                        )

    return blocks.where(F.col("shard") == scan % shards).select("lang", "codes", "vocabulary").mapInArrow(counted, COUNT_COLUMNS)


def frequent_entries(counts: DataFrame) -> np.ndarray:
    """Table entries of the phrases in ``counts``, collected as a bitmap, which is never larger than the table."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bucket").bitwiseAND(F.lit(63)))
    words = counts.groupBy(F.shiftright("bucket", 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toPandas()
    bits = np.unpackbits(words["bits"].to_numpy(np.int64).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    word, place = np.nonzero(bits)
    return words["word"].to_numpy(np.int64)[word] * 64 + place


def phrase_counts(blocks: DataFrame, least: int = LEAST_COUNT, shards: int = SHARDS, table_bits: int = TABLE_BITS) -> DataFrame:
    """(lang, phrase, words, n) for all words and phrases of up to four words that occur ``least`` times or more."""
    spark = blocks.sparkSession
    since = np.full(1 << table_bits, NEVER, np.uint8)
    schema = f"{COUNT_COLUMNS}, first int"
    running = spark.createDataFrame([], schema)
    scan, end = 0, shards
    while scan < end:
        new = scan_shard(blocks, since, scan, shards).withColumn("first", F.lit(scan))
        merged = running.unionByName(new).groupBy("lang", "phrase", "words", "bucket").agg(F.sum("n").alias("n"), F.min("first").alias("first"))
        # A phrase whose cycle is complete stays only if it is frequent.
        path = scratch_path(spark, "phrase-counts")
        merged.where((F.col("n") >= least) | (F.col("first") + shards > scan + 1)).write.parquet(path)
        running = spark.read.schema(schema).parquet(path)
        scan += 1
        found = frequent_entries(running.where((F.col("n") >= least) & (F.col("words") < LONGEST)))
        found = found[since[found] == NEVER]
        if len(found):
            since[found] = scan
            end = scan + shards
    return running.where(F.col("n") >= least).select("lang", "phrase", "words", "n")


def part(words: Column, start: int | Column, length: int | Column) -> Column:
    """``length`` words from the 1-based ``start``, as a phrase."""
    return F.array_join(F.slice(words, start, length), " ")


def score_phrases(counts: DataFrame) -> DataFrame:
    """(lang, phrase, words, a, l, r, score) of all phrases of two words or more in ``counts``.

    A phrase that occurs ``a`` times is cut after its first word, its second and so on; its parts occur ``l`` and ``r``
    times. The score is twice the share of ``a`` in ``l + r``, in millionths, at the cut where it is lowest.
    """
    wide = lambda x: x.cast("decimal(20,0)")
    words = F.split("phrase", " ")
    phrases = counts.where("words > 1").withColumnRenamed("n", "a")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")).select(
        "*", part(words, 1, F.col("cut")).alias("left"), part(words, F.col("cut") + 1, F.col("words") - F.col("cut")).alias("right")
    )
    lefts = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    rights = counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    joined = cuts.join(lefts, ["lang", "left"]).join(rights, ["lang", "right"])
    share = F.call_function("div", wide(F.col("a")) * F.lit(2 * SCORE_UNIT), wide(F.col("l")) + wide(F.col("r")))
    lowest = F.min(F.struct(share.alias("score"), "cut", "l", "r")).alias("lowest")
    return joined.groupBy("lang", "phrase", "words", "a").agg(lowest).select("lang", "phrase", "words", "a", "lowest.l", "lowest.r", "lowest.score")


def drop_contained(phrases: DataFrame, percent: int = CONTAINED_PERCENT) -> DataFrame:
    """Leave out phrases that mostly occur inside a longer one of ``phrases`` (lang, phrase, words, a)."""
    words = F.split("phrase", " ")
    # All runs of two words or more that are shorter than the phrase.
    runs = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.col("words") - 1),
            lambda size: F.transform(F.sequence(F.lit(1), F.col("words") - size + 1), lambda start: part(words, start, size)),
        )
    )
    inner = phrases.where("words > 2").select("lang", F.explode(runs).alias("phrase"), "a")
    longest = inner.groupBy("lang", "phrase").agg(F.max("a").alias("_longer"))
    wide = lambda x: x.cast("decimal(20,0)")
    mostly = wide(F.col("_longer")) * 100 >= wide(F.col("a")) * percent
    return phrases.join(longest, ["lang", "phrase"], "left").where(~F.coalesce(mostly, F.lit(False))).drop("_longer")


def mine_phrases(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP, shards: int = SHARDS) -> DataFrame:
    """The ``top`` phrases of each language by score: (lang, rank, phrase, a, l, r, n, score).

    ``docs`` has text and lang; a null text counts as empty and a null lang as ``und``. Repeated documents count each
    time. ``n`` is the number of words in the language. A language without a frequent phrase has no row.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "phrase-blocks")
    write_blocks(docs, path, shards)
    blocks = spark.read.schema(BLOCK_COLUMNS).parquet(path)
    phrases = drop_contained(score_phrases(phrase_counts(blocks, least, shards)))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = phrases.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    sizes = blocks.groupBy("lang").agg(F.sum("words").alias("n"))
    return best.join(sizes, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def corpus_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The most fixed phrases of each language in all documents."""
    return mine_phrases(spark.read.parquet(f"{sf_dir}/documents.parquet"))
