"""Merkle manifests of a document table: one digest for the whole, and a short proof for every row.

Rows are leaves, grouped by language, in ascending order of doc_id. Nodes are joined two by two up to one digest for
each language, and those up to the root, so a single row can be verified with the digests beside its way to the root.

No row is sorted to find its place. Each language has a bitmap of its doc_ids, kept as its non-empty words of 64 bits,
with a directory of the rows before each word; a row's place is that number plus the bits set below its own. Rows then
go into arrays of 1,024 consecutive places, and each array is reduced ten levels at once, so a table of a billion
rows takes three steps and no language gathers in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlife.functions.ranking import global_prefix
from fleetlife.session import checkpoint_root

#: Places in one array are 2 to this power; as many levels are reduced at once.
SLOT_BITS = 10
#: Bitmap words that share one entry of the upper directory.
CHUNK_BITS = 10
#: Below the bitmap word of every doc_id; rows without one come first.
NO_ID = -(1 << 58)

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def hashed(*parts: Column) -> Column:
    """SHA-256 of the parts put together, as lower-case hex digits."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf_digest(*values: Column) -> Column:
    """Digest of a row's values: each is ``-`` if null, else its number of bytes, a colon and the value."""
    texts = (value.cast("string") for value in values)
    return hashed(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts))


def folded(digest: Column, proof: Column) -> Column:
    """The root that ``digest`` leads to with the siblings of ``proof``, from the leaf upwards."""
    return F.aggregate(
        proof, digest, lambda node, by: F.when(by["left"], hashed(by["digest"], node)).otherwise(hashed(node, by["digest"]))
    )


def with_places(leaves: DataFrame) -> DataFrame:
    """Add ``at``, a row's place in its group from 0, and ``total``, the group's number of rows.

    ``leaves`` has group (string, not null), doc_id and digest. Rows without a doc_id come first. Rows that share a
    doc_id, which a bitmap cannot tell apart, are placed in the order of their digests.
    """
    shifted = lambda bits: F.call_function("shiftleft", F.lit(bits).cast("long"), F.col("doc_id").bitwiseAND(F.lit(63)).cast("int"))
    rows = leaves.withColumn("word", F.coalesce(F.shiftright("doc_id", 6), F.lit(NO_ID)))
    words = rows.groupBy("group", "word").agg(F.coalesce(F.bit_or(shifted(1)), F.lit(0)).alias("bits"), F.count("*").alias("rows"))
    words = words.withColumn("chunk", F.shiftright("word", CHUNK_BITS)).checkpoint()

    chunks = words.groupBy("group", "chunk").agg(F.sum("rows").alias("rows"))
    order = [F.col("group"), F.col("chunk")]
    chunks = global_prefix(chunks, order, F.col("rows"), "before")
    groups = chunks.groupBy("group").agg(F.min("before").alias("first"), F.sum("rows").alias("total"))
    chunks = chunks.join(groups, "group").select("group", "chunk", (F.col("before") - F.col("first")).alias("before"), "total")
    inside = Window.partitionBy("group", "chunk").orderBy("word").rowsBetween(Window.unboundedPreceding, -1)
    directory = (
        words.withColumn("inside", F.coalesce(F.sum("rows").over(inside), F.lit(0)))
        .join(chunks, ["group", "chunk"])
        .select("group", "word", "bits", "total", (F.col("before") + F.col("inside")).alias("before"),
                (F.bit_count("bits") == F.col("rows")).alias("clear"))
    )

    found = rows.join(directory, ["group", "word"])
    below = F.bit_count(F.col("bits").bitwiseAND(F.bitwise_not(shifted(-1))))
    same_word = Window.partitionBy("group", "word").orderBy("doc_id", "digest")
    placed = found.where("clear").withColumn("at", F.col("before") + below)
    repeated = found.where("not clear").withColumn("at", F.col("before") + F.row_number().over(same_word) - 1)
    return placed.unionByName(repeated).select(*leaves.columns, "at", "total")


def parents(nodes: Column) -> Column:
    """The next level of an array of digests: every two neighbours joined, a last single one hashed alone."""
    heads = F.filter(nodes, lambda _, i: i % 2 == 0)
    return F.transform(heads, lambda node, i: hashed(node, F.coalesce(F.get(nodes, 2 * i + 1), F.lit(""))))


def with_proofs(nodes: DataFrame) -> DataFrame:
    """Add each group's ``top`` digest, and ``proof``, the siblings on the way to it, as (left, digest).

    ``nodes`` has group, at, total and digest, with every place from 0 to total - 1 taken once. A node without a
    sibling has an empty digest in its place.
    """
    checkpoint_root(nodes.sparkSession)
    kept = F.struct(*nodes.columns)
    stages = []
    while True:
        arrays = nodes.groupBy("group", F.shiftright("at", SLOT_BITS).alias("block")).agg(
            F.first("total").alias("total"), F.sort_array(F.collect_list(F.struct("at", "digest", kept.alias("row")))).alias("slots")
        )
        # Levels that the group still needs, at most those of a full array.
        height = F.when(F.col("total") > 1, F.least(F.length(F.bin(F.col("total") - 1)), F.lit(SLOT_BITS))).otherwise(0)
        steps = F.slice(F.array(*map(F.lit, range(SLOT_BITS))), F.lit(1), height)
        levels = F.aggregate(
            steps, F.array(F.col("slots.digest")), lambda done, _: F.concat(done, F.array(parents(F.element_at(done, -1))))
        )
        stages.append(arrays.withColumn("levels", levels).checkpoint())
        last = F.get(F.element_at("levels", -1), F.lit(0))
        # Only as many levels of arrays as the logarithm of the largest group.
        if (stages[-1].agg(F.max("total")).first()[0] or 0) <= 1 << SLOT_BITS:
            break
        kept = F.lit(0)
        total = F.shiftright(F.col("total") + ((1 << SLOT_BITS) - 1), SLOT_BITS)
        nodes = stages[-1].select("group", F.col("block").alias("at"), total.alias("total"), last.alias("digest"))

    def siblings(levels: Column, i: Column) -> Column:
        def beside(level: Column, depth: Column) -> Column:
            at = F.call_function("shiftright", i, depth)
            return F.struct((at % 2 == 1).alias("left"), F.coalesce(F.get(level, at.bitwiseXOR(F.lit(1))), F.lit("")).alias("digest"))

        return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), beside)

    above = stages[-1].select("group", "block", last.alias("top"), F.array().cast("array<struct<left:boolean,digest:string>>").alias("above"))
    for stage in reversed(stages):
        each = F.transform(
            "slots", lambda x, i: F.struct(x["at"].alias("block"), x["row"].alias("row"), siblings(F.col("levels"), i).alias("proof"))
        )
        proved = stage.join(above, ["group", "block"]).select("group", "top", "above", F.inline(each))
        above = proved.select("group", "block", "top", F.concat("proof", "above").alias("above"), "row")
        if stage is not stages[0]:
            above = above.drop("row")
    return above.select("row.*", "top", F.col("above").alias("proof"))


def prove_rows(leaves: DataFrame) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to ``leaves`` (doc_id, lang, digest, and any columns Spark can sort).

    Every row is a leaf, also one without a doc_id or with a repeated one. Subroots are joined in the order of lang,
    null first and then by bytes. An empty table gives no row. The names group, at, total and top are reserved.
    """
    group = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    rows = with_proofs(with_places(leaves.withColumn("group", group))).checkpoint()
    subroots = rows.select("group", F.col("top").alias("digest")).distinct()
    places = global_prefix(subroots, [F.col("group")], name="rank")
    total = places.count()
    upper = with_proofs(places.select(F.lit("").alias("group"), (F.col("rank") - 1).alias("at"), F.lit(total).alias("total"), "digest", F.col("group").alias("of")))
    upper = upper.select(F.col("of").alias("group"), F.col("top").alias("root"), F.col("proof").alias("rest"))
    return rows.join(upper, "group").select(*leaves.columns, F.col("top").alias("subroot"), "root", F.concat("proof", "rest").alias("proof"))


def build_manifest(docs: DataFrame, columns: Sequence[str] = COLUMNS) -> DataFrame:
    """(doc_id, lang, digest, subroot, root, proof) for every row of ``docs``, over the values of ``columns``."""
    return prove_rows(docs.select(F.col("doc_id").cast("long"), "lang", leaf_digest(*map(F.col, columns)).alias("digest")))


def verify_rows(docs: DataFrame, manifest: DataFrame, columns: Sequence[str] = COLUMNS) -> DataFrame:
    """Add ``verified`` to ``docs``: whether a row still leads to the manifest's root.

    Rows are matched by doc_id; one that the manifest does not know is not verified. Of a repeated doc_id, a row is
    verified if it leads to the root from any of its places.
    """
    digest = leaf_digest(*map(F.col, columns))
    proofs = manifest.where("doc_id is not null").groupBy("doc_id").agg(F.collect_set(F.struct("root", "proof")).alias("_proofs"))
    matches = F.exists("_proofs", lambda x: folded(digest, x["proof"]) == x["root"])
    return docs.join(proofs, "doc_id", "left").select(*docs.columns, F.coalesce(matches, F.lit(False)).alias("verified"))


def tamper_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Proofs of all documents, tried on a copy in which every seventh or so has another number of characters."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    values = [F.col(x) for x in COLUMNS]
    changed = [F.col(x) + 1 if x == "n_chars" else F.col(x) for x in COLUMNS]
    hit = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    leaves = docs.select(
        F.col("doc_id").cast("long"), "lang", leaf_digest(*values).alias("digest"), F.when(hit, leaf_digest(*changed)).alias("found")
    )
    root = folded(F.coalesce("found", "digest"), F.col("proof"))
    return prove_rows(leaves).select(
        "doc_id",
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        hashed(F.array_join("proof.digest", "")).alias("proof_sha256"),
        root.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
