"""Near-duplicate titles by MinHash locality-sensitive hashing.

Titles are normalized and cut into word 3-shingles. Each title gets
``bands * rows`` MinHash values (built-in 64-bit hashes, one seed per value);
titles that agree on all values of any band become candidate pairs, and every
candidate is re-checked with the exact Jaccard similarity of the shingle sets.
With 16 bands of 4 rows, a pair of similarity 0.8 is a candidate with
probability 1 - (1 - 0.8^4)^16 > 0.999, while pairs below 0.3 rarely are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normalize_title(title: Column) -> Column:
    """Lower case, outer spaces trimmed, runs of white space made one space."""
    return F.trim(F.regexp_replace(F.lower(title), r"\s+", " "))


def shingles(text: Column, width: int = 3) -> Column:
    """Distinct word ``width``-shingles; a text of fewer words is one shingle."""
    words = F.split(text, " ")
    grams = F.transform(
        F.sequence(F.lit(0), F.size(words) - width),
        lambda i: F.array_join(F.slice(words, i + 1, width), " "),
    )
    return F.array_distinct(F.when(F.size(words) < width, F.array(text)).otherwise(grams))


def _seeded_hash(seed: int):
    return lambda s: F.xxhash64(F.lit(seed), s)


def minhash_bands(sh: Column, bands: int, rows: int) -> Column:
    """One hash per band of the band's MinHash values."""
    mins = [F.array_min(F.transform(sh, _seeded_hash(seed))) for seed in range(bands * rows)]
    return F.array(*[F.xxhash64(F.lit(b), *mins[b * rows : (b + 1) * rows]) for b in range(bands)])


def jaccard(a: Column, b: Column) -> Column:
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def near_duplicate_pairs(
    titles: DataFrame, threshold: float = 0.7, bands: int = 16, rows: int = 4
) -> DataFrame:
    """Pairs (video_a < video_b) whose title shingle sets have Jaccard >= ``threshold``.

    ``titles`` has video_id and title. Candidate pairs come from equal band
    hashes; each is reported once with its exact similarity.
    """
    prepared = titles.select("video_id", shingles(normalize_title(F.col("title"))).alias("sh")).cache()
    banded = prepared.select("video_id", F.posexplode(minhash_bands(F.col("sh"), bands, rows)).alias("band", "key"))
    a = banded.select(F.col("video_id").alias("video_a"), "band", "key")
    b = banded.select(F.col("video_id").alias("video_b"), "band", "key")
    candidates = a.join(b, ["band", "key"]).where(F.col("video_a") < F.col("video_b")).select("video_a", "video_b").distinct()
    sa = prepared.select(F.col("video_id").alias("video_a"), F.col("sh").alias("sh_a"))
    sb = prepared.select(F.col("video_id").alias("video_b"), F.col("sh").alias("sh_b"))
    scored = candidates.join(sa, "video_a").join(sb, "video_b").select(
        "video_a", "video_b", jaccard(F.col("sh_a"), F.col("sh_b")).alias("similarity")
    )
    return scored.where(F.col("similarity") >= threshold)
