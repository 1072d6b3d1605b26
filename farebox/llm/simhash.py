"""Near-duplicate detection with SimHash fingerprints compared tile by tile."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import saved, with_row_key
from farebox.llm.components import connected_components

#: Fingerprints that one tile holds on average, and the most that are compared in one group.
TILE_ROWS, GROUP_ROWS = 2048, 8192

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_BYTE_OFFSETS = (np.arange(8) * 256)[None, :]


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text: bit i is 1 if it is set in over half of the shingles' XXH64 values.

    Only A-Z are lower-cased; words are what stands between ASCII white space.
    Repeated shingles count each time, a shorter text is one shingle, and a text
    without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line, k = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[i:j], 42) for i, j in zip(starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist())),
                         dtype=">u8", count=len(words) - k + 1)
    # how often each byte value stands in each of the 8 byte positions gives the count of every bit
    values = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_OFFSETS).ravel(), minlength=2048).reshape(8, 256)
    ones = (values @ _BYTE_BITS).ravel() * 2 > len(hashes)
    return int.from_bytes(np.packbits(ones).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``row``, ``doc_id`` and the signed 64-bit ``fp`` of every document."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            fp = np.fromiter((text_fingerprint(t, shingle_words) for t in b["text"]), dtype=np.uint64, count=len(b))
            yield pd.DataFrame({"row": b["row"], "doc_id": b["doc_id"], "fp": fp.view(np.int64)})

    keyed = with_row_key(docs.select("doc_id", "text"), "row")
    return keyed.mapInPandas(scan, f"row long, doc_id {dict(docs.dtypes)['doc_id']}, fp long")


def linked_stars(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (a, b) that connect the same fingerprints as all pairs within ``radius`` bits do.

    The fingerprints are sorted by population count and compared in strips. Two
    fingerprints whose counts differ by more than the radius can't be within it,
    so a strip only meets the others in reach of its counts.
    """
    ones = np.bitwise_count(values)
    order = np.argsort(ones, kind="stable")
    values, ones = values[order], ones[order].astype(np.int64)
    linked = np.zeros(len(values), bool)
    for i in range(0, len(values), 256):
        strip = values[i : i + 256]
        end = np.searchsorted(ones, ones[min(i + 255, len(values) - 1)] + radius, "right")
        close = np.bitwise_count(strip[:, None] ^ values[None, i:end]) <= radius
        close[np.arange(len(strip)), np.arange(len(strip))] = False
        linked[i : i + len(strip)] |= close.any(1)
        linked[i:end] |= close.any(0)
    rest, heads, members = values[linked], [], []
    while len(rest):
        # grow one component from its first fingerprint; each one is compared with those not yet reached
        head, edge, rest = rest[0], rest[:1], rest[1:]
        while len(edge) and len(rest):
            near = np.zeros(len(rest), bool)
            for i in range(0, len(edge), 256):
                near |= (np.bitwise_count(edge[i : i + 256, None] ^ rest[None, :]) <= radius).any(0)
            edge, rest = rest[near], rest[~near]
            heads.append(np.full(len(edge), head))
            members.append(edge)
    none = np.empty(0, values.dtype)
    return np.concatenate([none, *heads]), np.concatenate([none, *members])


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links between different fingerprints (column ``fp``) of at most ``radius`` differing bits, enough to connect them all.

    The 64 bits are cut into radius + 1 bands. Two fingerprints within the radius
    agree on a whole band at least, so only those that share the leading bits of
    a band need comparing: they form a tile. The number of leading bits follows
    the number of fingerprints, which keeps tiles at about ``TILE_ROWS`` and the
    work in proportion to the input. A larger tile is cut into parts, and every
    pair of parts is compared in a group of its own.
    """
    total = prints.count()
    bands, width = radius + 1, 64 // (radius + 1)
    lead = min(width, max(0, int(np.ceil(np.log2(max(total, 1) / TILE_ROWS)))))
    tiles = prints.select("fp", F.posexplode(F.array(*[
        F.shiftrightunsigned("fp", 64 - b * width - lead).bitwiseAND(F.lit((1 << lead) - 1)) for b in range(bands)])).alias("band", "lead"))
    sizes = tiles.groupBy("band", "lead").agg(F.ceil(F.count("*") * 2 / GROUP_ROWS).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    groups = tiles.join(sizes, ["band", "lead"]).withColumn("own", F.when(F.col("parts") > 2, own).otherwise(0)).select(
        "band", "lead", "fp", F.explode(F.when(F.col("parts") > 2, F.transform(
            F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(F.least("own", other).alias("i"), F.greatest("own", other).alias("j"))))
            .otherwise(F.array(F.struct(F.lit(0).alias("i"), F.lit(0).alias("j"))))).alias("pair"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        a, b = linked_stars(group["fp"].to_numpy().view(np.uint64), radius)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return groups.groupBy("band", "lead", "pair").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits),
    ``component_id`` (the smallest doc_id of the group; null ids come last),
    ``kept`` (true for one document of each group, the one with that id) and
    ``row`` (the input row's number). Null and empty texts have fingerprint 0 and
    are linked like any other. An empty table gives an empty result.
    """
    found = saved(fingerprints(docs, shingle_words), "fingerprints")
    roots = connected_components(near_links(found.select("fp").distinct(), radius))
    grouped = found.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "row", "doc_id", "fp", F.coalesce("root", "fp").alias("root"))
    first = grouped.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row")).alias("first"))
    return grouped.join(first, "root").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("first.doc_id").alias("component_id"),
        (F.col("row") == F.col("first.row")).alias("kept"), "row")
