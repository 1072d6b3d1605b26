"""Language-model scores by prediction by partial matching (PPM) over bytes.

Every byte of a text is predicted from the six bytes before it, across white space. If
that context never preceded the byte in training, an escape leads to the next shorter
one, where the bytes already ruled out are excluded, and so on down to no context.
Where a training text is scored, the byte in question is left out of the counts;
otherwise long contexts would only recognise the text itself.

The trie of contexts is never held in one place. Its top, contexts of up to two bytes,
has a fixed largest size and is sent to every task. The rest is dealt to shards by the
nearest three bytes of the context, so a shard knows each of its contexts in full at
every length. Texts are dealt to blocks, and a block asks for each of its different
pairs of context and byte once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import saved, training_part, with_row_key

#: Bytes in the longest context. With the byte that follows, it fits into one 64-bit number.
ORDER = 6
#: Bytes of text in a block, and for how many bytes of all texts there is a shard.
BLOCK_BYTES, SHARD_BYTES = 8_000_000, 4_000_000
#: Longer texts are dealt in pieces of this size.
PIECE_BYTES = 1_000_000
#: Bytes of text that are keyed or looked up at once; a whole block's working arrays would be many times its size.
AT_ONCE_BYTES = 1_000_000
#: Compressed bytes of text whose short contexts are counted together.
COUNTED_BYTES = 1_000_000
#: So many of the most frequent words are sent to every task; rarer ones are looked up by a join.
FREQUENT_WORDS = 150_000
#: Stands around texts; UTF-8 never uses this byte.
END = b"\xff"
_ODD = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    """Only A-Z are lower-cased."""
    return (text or "").encode().lower().split()


def count_words(docs: DataFrame, held_out_parts: int = 10) -> DataFrame:
    """``word`` and ``n``, its count in the training part (0 if it only stands elsewhere).

    Every text ends in the empty word.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: tuple[Counter, Counter] = (Counter(), Counter())

        def flush() -> pd.DataFrame:
            new = [w for w in seen[0] if w not in seen[1]]
            out = pd.DataFrame({"word": [*seen[1], *new], "n": [*seen[1].values(), *[0] * len(new)]})
            seen[0].clear(), seen[1].clear()
            return out

        for b in batches:
            for text, learn in zip(b["text"], b["learn"]):
                words = words_of(text)
                words.append(b"")
                seen[int(learn)].update(words)
            if len(seen[0]) + len(seen[1]) > 1_000_000:
                yield flush()
        yield flush()

    rows = docs.select("text", training_part(F.col("doc_id"), held_out_parts).alias("learn"))
    return rows.mapInPandas(scan, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def keyed_bytes(pieces: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A key for each predicted byte, and where the keys of each piece start.

    A key holds the context, nearest byte first, and then the byte itself. Pieces are
    compressed, and their first ``ORDER`` bytes are only context.
    """
    pieces = [zstandard.decompress(p) for p in pieces]
    sizes = np.array([len(p) for p in pieces]) - ORDER
    ends = np.cumsum(sizes)
    keys = np.empty(ends[-1], np.uint64)
    cuts = [0, *np.flatnonzero(np.diff(np.cumsum(sizes + ORDER) // AT_ONCE_BYTES)) + 1, len(pieces)]
    for i, j in zip(cuts, cuts[1:]):
        flat = np.frombuffer(b"".join(pieces[i:j]), np.uint8)
        some = flat[ORDER:].astype(np.uint64)
        for k in range(1, ORDER + 1):
            some |= flat[ORDER - k : -k].astype(np.uint64) << np.uint64(8 * (ORDER + 1 - k))
        predicted = np.ones(len(some), bool)
        predicted[(np.cumsum(sizes[i:j] + ORDER)[:-1, None] - ORDER + np.arange(ORDER)).ravel()] = False
        keys[ends[i] - sizes[i] : ends[j - 1]] = some[predicted]
    return keys, ends - sizes


def counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, and how often each stands there."""
    return counted_in_order(np.sort(keys))


def counted_in_order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``counted`` for keys that are sorted already."""
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.diff(first, append=len(keys))


def looked_up(places: np.ndarray, values_of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The value of the key at each place; ``values_of`` gets the different keys in order."""
    parts = [slice(i, i + AT_ONCE_BYTES) for i in range(0, len(places), AT_ONCE_BYTES)]
    keys = counted(np.concatenate([counted(places[part])[0] for part in parts]))[0]
    values = values_of(keys)
    out = np.empty(len(places), values.dtype)
    for part in parts:
        order = np.argsort(places[part])
        out[part][order] = values[np.searchsorted(keys, places[part][order])]  # keys asked for in order are found faster
    return out


def shards_of(keys: np.ndarray, bits: int) -> np.ndarray:
    """A shard for each key, by the nearest three bytes of its context."""
    return ((keys >> np.uint64(8 * ORDER - 16)) * _ODD >> np.uint64(48)).astype(np.uint16) >> np.uint16(16 - bits)


def packed(keys: np.ndarray) -> bytes:
    """Differences of sorted numbers, all first bytes first, which leaves long runs of zeros to compress."""
    return zstandard.compress(np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T).view(np.uint64).ravel(), dtype=np.uint64)


class ShortContexts:
    """The top of the trie: counts after contexts of two bytes, one and none.

    ``codes`` are two bytes of context, the nearest first, and the byte that followed, so there are at most 256 ** 3.
    """

    def __init__(self, codes: np.ndarray, n: np.ndarray):
        order = np.argsort(codes)
        self.codes, self.n2 = codes[order].astype(np.int64), n[order].astype(float)
        two, one, byte = self.codes >> 8, self.codes >> 16, self.codes & 255
        self.n1 = np.bincount(one << 8 | byte, self.n2, 1 << 16)
        self.n0 = np.bincount(byte, self.n2, 256)
        self.total = [self.n0.sum(), self.n1.reshape(256, 256).sum(1), np.bincount(two, self.n2, 1 << 16)]
        self.kinds = [np.count_nonzero(self.n0), np.count_nonzero(self.n1.reshape(256, 256), 1), np.bincount(two, minlength=1 << 16)]
        # how often the bytes that a context has seen stand after the next shorter one
        self.seen0 = (self.n1.reshape(256, 256) > 0) @ self.n0
        self.seen1 = np.bincount(two, self.n1[one << 8 | byte], 1 << 16)

    def after_two(self, codes: np.ndarray) -> np.ndarray:
        if not len(self.codes):
            return np.zeros(len(codes))
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.where(self.codes[at] == codes, self.n2[at], 0.0)


def levels(keys: np.ndarray, n: np.ndarray, short: ShortContexts) -> Iterator[tuple]:
    """Follow each key from its longest context to none.

    Each step gives, for every key: how often its byte followed the context, how often
    any byte did, and how many different ones; then how often, and how many, of them had
    already been seen after the next longer context.
    """
    pair, at, n = keys, np.arange(len(keys)), n.astype(float)
    seen, before = np.zeros(len(keys)), np.zeros(len(keys))
    for order in range(ORDER, 2, -1):
        context = pair >> np.uint64(8)
        group = np.cumsum(np.concatenate(([False], context[1:] != context[:-1])))
        total, kinds = np.bincount(group, n), np.bincount(group, n > 0)
        here = group[at]
        yield n[at], total[here], kinds[here], seen, before
        shorter = pair >> np.uint64(16) << np.uint64(8) | pair & np.uint64(255)
        if order > 3:
            pair = counted(shorter)[0]
            up = np.searchsorted(pair, shorter)
            fewer = np.bincount(up, n)
            seen = np.bincount(group, fewer[up] * (n > 0))[here]
            at, n = up[at], fewer
        else:
            last = short.after_two(shorter.astype(np.int64))
            seen = np.bincount(group, last * (n > 0))[here]
        before = kinds[here]
    two, one, byte = ((keys >> np.uint64(8 * k)).astype(np.int64) for k in (ORDER - 1, ORDER, 0))
    byte &= 255
    yield last[at], short.total[2][two], short.kinds[2][two], seen, before
    yield short.n1[one << 8 | byte], short.total[1][one], short.kinds[1][one], short.seen1[two], short.kinds[2][two]
    yield short.n0[byte], short.total[0], short.kinds[0], short.seen0[one], short.kinds[1][one]


def log_probabilities(keys: np.ndarray, n: np.ndarray, short: ShortContexts) -> tuple[np.ndarray, np.ndarray]:
    """log10 probability of each key's byte after its context, as it is and with one occurrence left out.

    Where a context has seen the byte n times among t, it gets (n - 1/2) / t. Half an
    occurrence of each different byte is left for an escape to the next shorter context,
    where bytes that were possible before are excluded. Bytes never seen share what is left at last.
    """
    out = []
    p, is_open = [np.ones(len(keys)) for _ in range(2)], [np.ones(len(keys), bool) for _ in range(2)]
    for step, (count, total, kinds, seen, before) in enumerate(levels(keys, n, short)):
        for i, own in enumerate((np.zeros(len(keys)), (n > 0).astype(float))):
            # still open with its own occurrence left out: longer contexts have seen the byte just that once
            again = own if step else 0 * own
            left = total - own - (seen - again * count)
            different = kinds - own * (count == 1) - (before - again)
            found = count - own
            asked = is_open[i] & (left > 0)
            share = np.where(found > 0, found - 0.5, different / 2)
            p[i][asked] *= share[asked] / left[asked]
            is_open[i] &= found <= 0
    for i, own in enumerate((0, n > 0)):
        unseen = 256 - (kinds - own * (count == 1))
        out.append(np.log10(np.where(is_open[i], p[i] / unseen, p[i])))
    return out[0], out[1]


def cut(batches: Iterable[pd.DataFrame], piece_bytes: int) -> Iterator[pd.DataFrame]:
    """``row``, ``learn``, ``part`` and ``bytes``: each text with its end, in compressed pieces that begin with the ``ORDER`` bytes before them."""
    for b in batches:
        found = []
        for row, learn, text in zip(b["row"], b["learn"], b["text"]):
            whole = END * ORDER + b" ".join(words_of(text)) + END
            found += [(row, learn, i, zstandard.compress(whole[i : i + piece_bytes + ORDER], 1)) for i in range(0, len(whole) - ORDER, piece_bytes)]
        yield pd.DataFrame(found, columns=["row", "learn", "part", "bytes"])


def count_short_contexts(rows: DataFrame, piece_bytes: int) -> ShortContexts:
    """Count what follows each two bytes of the texts that are learned from.

    Texts are cut and counted by one function, since each Python function of a task has a process and memory of its own.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in cut(batches, piece_bytes):
            block = np.cumsum([len(x) for x in b["bytes"]]) // COUNTED_BYTES
            for _, some in b["bytes"].groupby(block):
                keys = keyed_bytes(some)[0]
                codes, n = counted((keys >> np.uint64(8 * ORDER - 8) << np.uint64(8) | keys & np.uint64(255)).astype(np.uint32))
                yield pd.DataFrame({"code": codes.astype(np.int32), "n": n})

    found = rows.where("learn").select("row", "learn", "text").mapInPandas(count, "code int, n long").groupBy("code").agg(F.sum("n").alias("n")).toPandas()
    return ShortContexts(found["code"].to_numpy(np.int64), found["n"].to_numpy(np.int64))


def byte_scores(rows: DataFrame, block_bytes: int = BLOCK_BYTES, shard_bytes: int = SHARD_BYTES, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """``row`` and ``score``, the log10 probability of each text, for ``rows`` of ``row``, ``text`` and ``learn``."""
    size = rows.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    blocks, bits = size // block_bytes + 1, min((size // shard_bytes).bit_length(), 16)
    pieces = rows.select("row", "learn", "text").mapInPandas(lambda batches: cut(batches, piece_bytes), "row long, learn boolean, part long, bytes binary")
    short = rows.sparkSession.sparkContext.broadcast(count_short_contexts(rows, piece_bytes))
    dealt = pieces.select("row", "bytes", (F.pmod(F.xxhash64("row", "part"), F.lit(blocks)) * 2 + F.col("learn").cast("long")).alias("block"))

    def ask(group: pd.DataFrame) -> pd.DataFrame:
        places = keyed_bytes(group["bytes"])[0]
        places.sort()  # in place: a block's arrays are large
        keys, n = counted_in_order(places)
        del places
        shard = shards_of(keys, bits)
        order, block = np.argsort(shard, kind="stable"), int(group["block"].iloc[0])
        keys, n, shard = keys[order], n[order].astype(np.uint32), shard[order]
        cuts = [0, *np.flatnonzero(np.diff(shard)) + 1, len(keys)]
        return pd.DataFrame([(int(shard[i]), block, packed(keys[i:j]), zstandard.compress(n[i:j].tobytes(), 1) if block % 2 else None) for i, j in zip(cuts, cuts[1:])],
                            columns=["shard", "block", "keys", "n"])

    def answer(group: pd.DataFrame) -> pd.DataFrame:
        asked = [unpacked(k) for k in group["keys"]]
        keys = counted(np.concatenate(asked))[0]
        seen = np.zeros(len(keys), np.int64)
        for own, n in zip(asked, group["n"]):
            if n is not None:
                seen[np.searchsorted(keys, own)] += np.frombuffer(zstandard.decompress(n), np.uint32)
        scores = [s.astype(np.float32) for s in log_probabilities(keys, seen, short.value)]
        return group[["shard", "block"]].assign(scores=[zstandard.compress(scores[b % 2][np.searchsorted(keys, own)].tobytes(), 1) for b, own in zip(group["block"], asked)])

    def score(group: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        def values_of(keys: np.ndarray) -> np.ndarray:
            value = np.empty(len(keys), np.float32)
            value[np.argsort(shards_of(keys, bits), kind="stable")] = np.frombuffer(b"".join(map(zstandard.decompress, answers.sort_values("shard")["scores"])), np.float32)
            return value

        places, starts = keyed_bytes(group["bytes"])
        at_place = looked_up(places, values_of)
        return pd.DataFrame({"row": group["row"], "score": np.add.reduceat(at_place, starts, dtype=np.float64)})

    answers = (dealt.groupBy("block").applyInPandas(ask, "shard int, block long, keys binary, n binary")
               .groupBy("shard").applyInPandas(answer, "shard int, block long, scores binary"))
    parts = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(score, "row long, score double")
    return parts.groupBy("row").agg(F.sum("score").alias("score"))


def score_documents(docs: DataFrame, held_out_parts: int = 10, frequent: int = FREQUENT_WORDS) -> DataFrame:
    """Score every text under a PPM model, and under single words as a baseline.

    Both learn from the documents whose crc32(doc_id) modulo ``held_out_parts`` is
    not 0; a null id counts as held out. Words are lower-cased (A-Z only) and one
    space apart. Returns one row per input row: ``doc_id``, ``held_out``, ``n_tokens``
    (words and the end), ``n_known`` (those seen in training), ``train_tokens``,
    ``base_score`` and ``score`` (log10 probabilities). Null and empty texts are just
    an end. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    words = saved(count_words(docs, held_out_parts), "word_counts")
    totals = words.agg(F.sum("n").alias("tokens"), F.count_if(F.col("n") > 0).alias("kinds")).first()
    tokens, kinds = totals.tokens or 0, totals.kinds or 0
    base = lambda n: F.log10((n + 0.1) / (tokens + 0.1 * (kinds + 1)))
    # the count from which on words are few enough to be sent along
    least, room = None, frequent
    for r in words.where("n > 0").groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        room -= r["count"]
        if room < 0:
            break
        least = r["n"]
    top = words.where(F.col("n") >= (least or 1 << 62)).withColumn("base", base(F.col("n"))).toPandas()
    table = spark.sparkContext.broadcast((list(top["word"]), top["base"].to_numpy()))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        common, base_of = table.value
        place = {bytes(w): i for i, w in enumerate(common)}
        get = place.get
        for b in batches:
            rare, done = [], []
            for row, doc, text in zip(b["row"], b["doc_id"], b["text"]):
                found = words_of(text)
                found.append(b"")
                known = [i for w in found if (i := get(w)) is not None]
                done.append((row, doc, len(found), len(known), base_of[known].sum()))
                if len(known) < len(found):
                    rare += [(row, w, n) for w, n in Counter(w for w in found if w not in place).items()]
            sums = pd.DataFrame(done, columns=["row", "doc_id", "n_tokens", "n_known", "base_score"])
            # no word holds a space, so this key only keeps the rows of finished sums apart in the join
            sums["word"], sums["times"] = [b" %d" % r for r in sums["row"]], 0
            yield sums
            for i in range(0, len(rare), 100_000):
                yield pd.DataFrame(rare[i : i + 100_000], columns=["row", "word", "times"]).assign(doc_id=None, n_tokens=0, n_known=0, base_score=0.0)

    keyed = with_row_key(docs.select("doc_id", "text"), "row")
    parts = keyed.mapInPandas(scan, f"row long, doc_id {dict(docs.dtypes)['doc_id']}, word binary, times int, n_tokens int, n_known int, base_score double")
    times = F.col("times")
    looked_up = parts.join(words, "word", "left").select(
        "row", "doc_id", "n_tokens", (F.col("n_known") + F.when(F.col("n") > 0, times).otherwise(0)).alias("n_known"),
        (F.col("base_score") + F.when(times > 0, times * base(F.coalesce("n", F.lit(0)))).otherwise(0.0)).alias("base_score"))
    scores = byte_scores(keyed.select("row", "text", training_part(F.col("doc_id"), held_out_parts).alias("learn")))
    sums = looked_up.unionByName(scores, allowMissingColumns=True).groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),  # only the row of finished sums carries it
        *[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")])
    return sums.select("doc_id", (~training_part(F.col("doc_id"), held_out_parts)).alias("held_out"), "n_tokens", "n_known",
                       F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
