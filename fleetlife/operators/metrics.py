"""Evaluation of remaining-life predictions by time to failure.

Every function takes a table with ``y`` (true remaining life, seconds) and
``p`` (prediction, seconds), plus keys, so each can be checked without a
trained model. All statistics are aggregations; bootstrap draws and the ranks
for the goodness-of-fit statistics are made in Spark tasks, never on the
driver.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.functions import columns as C
from fleetlife.functions.columns import BAND_EDGES_S
from fleetlife.functions.ranking import global_prefix
from fleetlife.session import checkpoint_root

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BANDS = ("all", "mid", "last")
LEVELS = (0.1, 0.05, 0.01)
N_BOOT = 1000
#: Rows that one task of the exact bootstrap draws from.
CHUNK_ROWS = 50_000
#: Rows that get their Poisson weights at once, few enough for the weights to stay in a processor's cache.
WEIGHED_ROWS = 64
SEED = 7
# Loss weights and their thresholds (seconds): late over-prediction in the
# last hour, and large misses in the middle and long horizons.
LATE_WEIGHT, MID_WEIGHT, LONG_WEIGHT = 40.0, 20.0, 10.0
MID_TOLERANCE_S, LONG_TOLERANCE_S = 600.0, 1200.0


def in_band(band: str, y: Column | None = None) -> Column:
    """Evaluation bands: 'mid' is 3600 <= y <= 10800 and 'last' y <= 3600, so 3600 is in both."""
    y = F.col("y") if y is None else y
    mid, long = BAND_EDGES_S
    if band == "all":
        return F.lit(True)
    if band == "mid":
        return (y >= F.lit(mid)) & (y <= F.lit(long))
    return y <= F.lit(mid)


def loss_weight(y: Column, p: Column) -> Column:
    e = p - y
    mid, long = BAND_EDGES_S
    return (
        F.when((e > 0) & (y <= F.lit(mid)), F.lit(LATE_WEIGHT))
        .when((F.abs(e) > F.lit(MID_TOLERANCE_S)) & (y > F.lit(mid)) & (y <= F.lit(long)), F.lit(MID_WEIGHT))
        .when((F.abs(e) > F.lit(LONG_TOLERANCE_S)) & (y > F.lit(long)), F.lit(LONG_WEIGHT))
        .otherwise(F.lit(1.0))
    )


def loss_term(y: Column | None = None, p: Column | None = None) -> Column:
    """``(k * (p - y))^2`` with the asymmetric weight k."""
    y = F.col("y") if y is None else y
    p = F.col("p") if p is None else p
    return F.pow(loss_weight(y, p) * (p - y), 2)


def asymmetric_loss(preds: DataFrame) -> DataFrame:
    """One row: the number of predictions and the mean asymmetric loss (null when there are none)."""
    return preds.agg(F.count(F.lit(1)).alias("n"), F.avg(loss_term()).alias("loss"))


def _band_aggs(band: str) -> list[Column]:
    hit = in_band(band)
    sq = F.pow(F.col("p") - F.col("y"), 2)
    return [
        F.count(F.when(hit, 1)).alias(f"n_{band}"),
        F.sqrt(F.avg(F.when(hit, sq))).alias(f"rmse_{band}"),
        F.avg(F.when(hit, loss_term())).alias(f"loss_{band}"),
    ]


def band_summary(preds: DataFrame, keys: list[str]) -> DataFrame:
    """Per group of ``keys``: for each band its count, RMSE and mean loss, as columns, in one pass."""
    aggs = [a for b in BANDS for a in _band_aggs(b)]
    return preds.groupBy(*keys).agg(*aggs)


def _stack_bands(summary: DataFrame, keys: list[str], metrics: list[str]) -> DataFrame:
    parts = ", ".join(
        f"'{b}', " + ", ".join(f"`{m}_{b}`" for m in metrics) for b in BANDS
    )
    names = ", ".join(["band", *metrics])
    return summary.selectExpr(*[f"`{k}`" for k in keys], f"stack({len(BANDS)}, {parts}) as ({names})")


def banded_rmse(preds: DataFrame) -> DataFrame:
    """RMSE overall, in the one-to-three-hour band and in the last hour; null for an empty band."""
    return _stack_bands(band_summary(preds, []), [], ["n", "rmse"]).select(
        "band", F.col("n").cast("long").alias("n"), "rmse"
    )


def banded_loss(preds: DataFrame) -> DataFrame:
    """The asymmetric loss per band, whatever the parity of its size; null for an empty band."""
    return _stack_bands(band_summary(preds, []), [], ["n", "loss"]).select(
        "band", F.col("n").cast("long").alias("n"), "loss"
    )


def episode_rmse(preds: DataFrame) -> DataFrame:
    """Banded RMSE for each episode separately."""
    s = band_summary(preds, ["device", "episode"])
    return s.select(
        "device",
        "episode",
        F.col("n_all").cast("long").alias("n"),
        "rmse_all",
        "rmse_mid",
        "rmse_last",
    )


def band_metrics(preds: DataFrame, keys: list[str]) -> DataFrame:
    """Per group of ``keys`` and band: count, RMSE and loss."""
    return _stack_bands(band_summary(preds, keys), keys, ["n", "rmse", "loss"]).select(
        *keys, "band", F.col("n").cast("long").alias("n"), "rmse", "loss"
    )


def candidate_metrics(preds: DataFrame) -> DataFrame:
    """Per candidate and band: count, RMSE and loss."""
    return band_metrics(preds, ["candidate"])


def best_candidate(preds: DataFrame) -> DataFrame:
    """The candidate with the lowest last-hour RMSE (nulls last); the smaller candidate wins a tie."""
    s = band_summary(preds, ["candidate"])
    return (
        s.select(F.col("candidate").cast("long").alias("candidate"), "rmse_last", "rmse_all")
        .orderBy(F.col("rmse_last").asc_nulls_last(), F.col("candidate").asc())
        .limit(1)
    )


def candidate_report(preds: DataFrame) -> DataFrame:
    """Per candidate and band: count, RMSE, loss and whether the candidate is the chosen one."""
    chosen = best_candidate(preds).select("candidate", F.lit(True).alias("_chosen"))
    return (
        candidate_metrics(preds)
        .join(chosen, "candidate", "left")
        .select(
            F.col("candidate").cast("long").alias("candidate"),
            "band",
            "n",
            "rmse",
            "loss",
            F.coalesce(F.col("_chosen"), F.lit(False)).alias("chosen"),
        )
    )


# ---------------------------------------------------------------- bootstrap


def _ratios(means: DataFrame, levels=LEVELS) -> DataFrame:
    """Per band and level: percentile bounds of the resample means divided by the mean of those means."""
    qs = sorted({q for a in levels for q in (a / 2, 1 - a / 2)})
    stats = means.groupBy("band").agg(
        F.avg("m").alias("_center"), F.percentile(F.col("m"), F.array(*[F.lit(q) for q in qs])).alias("_pct")
    )
    grid = F.array(
        *[
            F.struct(
                F.lit(float(a)).alias("level"),
                F.lit(qs.index(a / 2) + 1).alias("lo_i"),
                F.lit(qs.index(1 - a / 2) + 1).alias("hi_i"),
            )
            for a in levels
        ]
    )
    center = F.col("_center")
    ok = center.isNotNull() & (center != F.lit(0.0))
    per_level = stats.select("band", "_center", "_pct", F.explode(grid).alias("_l"))
    return per_level.select(
        "band",
        F.col("_l.level").alias("level"),
        F.when(ok, F.element_at("_pct", F.col("_l.lo_i")) / center).alias("lo_ratio"),
        F.when(ok, F.element_at("_pct", F.col("_l.hi_i")) / center).alias("hi_ratio"),
    )


def _complete_bands(ratios: DataFrame, counts: DataFrame, spark: SparkSession, levels=LEVELS) -> DataFrame:
    grid = spark.createDataFrame([(b, float(a)) for b in BANDS for a in levels], "band string, level double")
    return (
        grid.join(counts, "band", "left")
        .join(ratios, ["band", "level"], "left")
        .select("band", "level", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "lo_ratio", "hi_ratio")
    )


def _masks(y: np.ndarray) -> dict[str, np.ndarray]:
    """Rows of each evaluation band."""
    mid, long = BAND_EDGES_S
    return {"all": np.ones(len(y), bool), "mid": (y >= mid) & (y <= long), "last": y <= mid}


def chunk_draws(sizes: np.ndarray, chunk: int, n_boot: int, seed: list[int]) -> np.ndarray:
    """How many draws of each resample fall to one chunk, when as many rows are drawn as all ``sizes`` hold.

    The draws are halved down a binary tree over the chunks. Every branching is drawn from a seed of its own, so chunks
    agree on it without exchanging anything, and a chunk looks only at the branchings above it.
    """
    before = np.append(0, np.cumsum(sizes))
    low, high = 0, len(sizes)
    draws = np.full(n_boot, before[-1], np.int64)
    while high - low > 1:
        middle = (low + high) // 2
        rows = before[high] - before[low]
        left = np.random.default_rng([*seed, low, high]).binomial(draws, (before[middle] - before[low]) / max(rows, 1))
        if chunk < middle:
            draws, high = left, middle
        else:
            draws, low = draws - left, middle
    return draws


def bootstrap_ratios(preds: DataFrame, keys: list[str], n_boot: int = N_BOOT, seed: int = SEED) -> DataFrame:
    """Exact bootstrap of the mean residual per band, as range ratios.

    Rows are dealt to chunks by a hash of their keys. Each resample's n draws are first divided among the chunks, in
    proportion to their sizes, and each chunk then draws its part from its own rows. Together that is drawing n rows
    with replacement, yet a chunk returns nothing but one sum per band and resample.
    """
    spark = preds.sparkSession
    rows = preds.select(*keys, F.col("y").cast("double"), (F.col("y") - F.col("p")).cast("double").alias("r")).where("r is not null")
    chunks = max(1, -(-rows.count() // CHUNK_ROWS))
    rows = rows.withColumn("_chunk", F.pmod(F.xxhash64(*keys), F.lit(chunks)).cast("int"))
    counted = rows.groupBy("_chunk").agg(*(F.count(F.when(in_band(b), 1)).alias(b) for b in BANDS)).orderBy("_chunk").collect()
    number = {row["_chunk"]: i for i, row in enumerate(counted)}
    sizes = {band: np.array([row[band] for row in counted], np.int64) for band in BANDS}

    def draw(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(keys)
        chunk, r, out = number[int(rows["_chunk"].iloc[0])], rows["r"].to_numpy(), []
        for k, (band, mask) in enumerate(_masks(rows["y"].to_numpy()).items()):
            own, n = r[mask], int(sizes[band].sum())
            if not len(own):
                continue
            for b, part in enumerate(chunk_draws(sizes[band], chunk, n_boot, [seed, k])):
                drawn = np.random.default_rng([seed, k, b, chunk]).integers(0, len(own), part)
                out.append((band, b, own[drawn].sum() / n))
        return pd.DataFrame(out, columns=["band", "b", "m"])

    # Dealt out by number, or partitions, which are small beside the work on them, would be merged until most tasks are idle.
    dealt = rows.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "_chunk").groupBy("_chunk")
    means = dealt.applyInPandas(draw, "band string, b int, m double").groupBy("band", "b").agg(F.sum("m").alias("m"))
    counts = spark.createDataFrame([(band, int(sizes[band].sum())) for band in BANDS], "band string, n long")
    return _complete_bands(_ratios(means), counts, spark)


def poisson_one(u: np.ndarray) -> np.ndarray:
    """Poisson(1) counts from uniform numbers, by inverting the distribution until doubles cannot tell it from 1."""
    terms = [math.exp(-1.0)]
    while sum(terms) + terms[-1] / len(terms) > sum(terms):
        terms.append(terms[-1] / len(terms))
    return np.searchsorted(np.cumsum(terms)[:-1], u, side="right")


def hashed_draws(row: np.ndarray, n: int) -> np.ndarray:
    """For each row's 64-bit hash, n random 64-bit integers that depend on nothing else (the SplitMix64 sequence)."""
    z = row[:, None] + np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    other = z >> np.uint64(30)
    for factor, shift in ((0xBF58476D1CE4E5B9, 27), (0x94D049BB133111EB, 31)):
        z ^= other
        z *= np.uint64(factor)
        np.right_shift(z, np.uint64(shift), out=other)
    z ^= other
    return z


def unit_numbers(z: np.ndarray) -> np.ndarray:
    """Numbers from 0 to 1 from the upper 53 bits of 64-bit integers."""
    return (z >> np.uint64(11)) * 2.0**-53


def poisson_table() -> np.ndarray:
    """The Poisson(1) count for each value of the upper 16 bits of a random integer, -1 where the others decide too."""
    first = np.arange(1 << 16, dtype=np.uint64) << np.uint64(48)
    low, high = (poisson_one(unit_numbers(z)) for z in (first, first | np.uint64((1 << 48) - 1)))
    return np.where(low == high, low, -1).astype(np.int8)


def poisson_weights(row: np.ndarray, n: int, table: np.ndarray) -> np.ndarray:
    """For each row's 64-bit hash, its n Poisson(1) counts; ``table`` is that of :func:`poisson_table`."""
    z = hashed_draws(row, n)
    counts = table.take((z >> np.uint64(48)).view(np.int64))
    unsure = np.flatnonzero(counts < 0)
    counts.flat[unsure] = poisson_one(unit_numbers(z.flat[unsure]))
    return counts.astype(float)


def bootstrap_ratios_poisson(preds: DataFrame, keys: list[str], n_boot: int = N_BOOT, seed: int = SEED) -> DataFrame:
    """Bootstrap range ratios where each residual gets an independent Poisson(1) weight per resample.

    A row's weights are drawn once, from a hash of its keys, and serve all bands. Each partition returns one weighted
    sum per band and resample; resamples with total weight 0 are skipped.
    """
    spark = preds.sparkSession
    rows = preds.select(
        F.col("y").cast("double"), (F.col("y") - F.col("p")).cast("double").alias("r"), F.xxhash64(F.lit(seed), *keys).alias("h")
    ).where("r is not null")
    # A few bytes a row, but a thousand draws: dealt out evenly, or merged partitions would leave most tasks idle.
    rows = rows.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "h")

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, n, table = np.zeros((2 * len(BANDS), n_boot)), np.zeros(len(BANDS)), poisson_table()
        for batch in batches:
            r, h = batch["r"].to_numpy(), batch["h"].to_numpy().view(np.uint64)
            masks = np.stack(list(_masks(batch["y"].to_numpy()).values()))
            shares = np.concatenate([np.where(masks, r, 0.0), masks])
            for i in range(0, len(batch), WEIGHED_ROWS):
                part = slice(i, i + WEIGHED_ROWS)
                sums += shares[:, part] @ poisson_weights(h[part], n_boot, table)
            n += masks.sum(1)
        wr, w = sums.reshape(2, len(BANDS), n_boot)
        yield pd.concat([pd.DataFrame({"band": band, "b": range(n_boot), "wr": wr[i], "w": w[i], "n": n[i]}) for i, band in enumerate(BANDS)])

    checkpoint_root(spark)
    sums = rows.mapInPandas(weigh, "band string, b int, wr double, w double, n double").groupBy("band", "b")
    sums = sums.agg(*(F.sum(x).alias(x) for x in ("wr", "w", "n"))).checkpoint()
    means = sums.where("w > 0").select("band", "b", (F.col("wr") / F.col("w")).alias("m"))
    counts = sums.groupBy("band").agg(F.max("n").cast("long").alias("n"))
    return _complete_bands(_ratios(means), counts, spark)


# ------------------------------------------------------ residual diagnostics


def residual_moments(resid: DataFrame) -> DataFrame:
    return resid.agg(
        F.count(F.lit(1)).alias("n"),
        F.min("r").alias("a"),
        F.max("r").alias("b"),
        F.avg("r").alias("m"),
        F.stddev_pop("r").alias("s"),
    )


def residual_histogram(resid: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width density histogram of residuals ``r`` beside the fitted normal density at bin midpoints."""
    spark = resid.sparkSession
    mo = residual_moments(resid).first()
    n, a, b, m, s = mo["n"], mo["a"], mo["b"], mo["m"], mo["s"]
    if n == 0:
        return spark.createDataFrame([], "bin long, lo double, hi double, count long, density double, normal_density double")
    w = (b - a) / bins
    if w > 0:
        idx = F.least(F.floor((F.col("r") - F.lit(a)) / F.lit(w)) + 1, F.lit(bins))
    else:
        idx = F.lit(1)
    counts = resid.groupBy(idx.cast("long").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(1, bins + 1).select(F.col("id").alias("bin"))
    mid = F.lit(a) + (F.col("bin") - F.lit(0.5)) * F.lit(w)
    with_counts = grid.join(F.broadcast(counts), "bin", "left").withColumn("count", F.coalesce("count", F.lit(0)).cast("long"))
    density = F.col("count") / F.lit(n * w) if w > 0 else F.lit(None).cast("double")
    normal = C.normal_pdf(mid, F.lit(m), F.lit(s)) if (w > 0 and s and s > 0) else F.lit(None).cast("double")
    return with_counts.select(
        "bin",
        (F.lit(a) + (F.col("bin") - 1) * F.lit(w)).alias("lo"),
        (F.lit(a) + F.col("bin") * F.lit(w)).alias("hi"),
        "count",
        density.alias("density"),
        normal.alias("normal_density"),
    )


def residual_qq(resid: DataFrame, grid: int = 99) -> DataFrame:
    """Residual quantiles (linear interpolation) against fitted normal quantiles at q = 1/(grid+1) ... grid/(grid+1).

    Residuals are ranked by a distributed sort, and only the two beside each quantile are fetched.
    """
    qs = [round((i + 1) / (grid + 1), 10) for i in range(grid)]
    known = resid.where("r is not null").select("r", F.xxhash64(*resid.columns).alias("tie"))
    mo = residual_moments(known).first()
    places = [(mo["n"] - 1) * q for q in qs] if mo["n"] else []
    wanted = {f(place) + 1 for place in places for f in (math.floor, math.ceil)}
    # Equal residuals are told apart by a hash, so that no task gets all of them.
    ranked = global_prefix(known, [F.col("r").asc(), F.col("tie").asc()], name="i") if wanted else None
    value = {x["i"]: x["r"] for x in ranked.where(F.col("i").isin(wanted)).collect()} if wanted else {}
    rows = [(q, None, None) for q in qs]
    for k, place in enumerate(places):
        low, high = value[math.floor(place) + 1], value[math.ceil(place) + 1]
        rows[k] = (qs[k], low + (high - low) * (place % 1), mo["m"] + mo["s"] * C.normal_quantile(qs[k]))
    return resid.sparkSession.createDataFrame(rows, "q double, sample_q double, normal_q double")


def residual_normality(resid: DataFrame, keys: list[str]) -> DataFrame:
    """Kolmogorov-Smirnov and Anderson-Darling statistics of residuals against their fitted normal.

    Ranks come from a distributed global sort; both statistics are then one
    aggregation over the ranked rows.
    """
    mo = residual_moments(resid).first()
    n, m, s = mo["n"], mo["m"], mo["s"]
    spark = resid.sparkSession
    if n == 0 or not s:
        return spark.createDataFrame([(n, m, s, None, None)], "n long, mean double, sd double, ks_d double, ad_a2 double")
    ranked = global_prefix(resid, [F.col("r").asc(), *[F.col(k).asc() for k in keys]], name="i")
    cdf = C.normal_cdf(F.col("r"), F.lit(m), F.lit(s))
    sf = C.normal_sf(F.col("r"), F.lit(m), F.lit(s))
    i = F.col("i").cast("double")
    ks = F.greatest(i / F.lit(n) - cdf, cdf - (i - 1) / F.lit(n))
    ad = (F.lit(2.0) * i - 1) * F.log(cdf) + (F.lit(2.0 * n) - F.lit(2.0) * i + 1) * F.log(sf)
    return ranked.agg(
        F.lit(n).cast("long").alias("n"),
        F.lit(m).alias("mean"),
        F.lit(s).alias("sd"),
        F.max(ks).alias("ks_d"),
        (F.lit(-float(n)) - F.sum(ad) / F.lit(float(n))).alias("ad_a2"),
    )
