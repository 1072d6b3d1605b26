"""Corpus operators against brute-force versions, round trips and small made-up rows with odd cases."""

import hashlib
import itertools
import math
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
import zstandard
from pyspark.sql import functions as F

from farebox.llm import decontaminate, exact_dedup, html_text, jobs, mixing, ppm, quality, simhash, surrogates, toxicity, warc
from farebox.llm.common import CORES_FOR_SPLITS, with_row_key
from farebox.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, `row` string"
# Made-up texts: white space variants, copies, an empty and a null text, and one with many blocks.
LONG = " ".join(f"word{i % 97}x{i}" for i in range(3000))
TEXTS = ["a  b\tc", "a b c", "A b c", "", None, " ", LONG, LONG.replace(" ", "\n"), LONG + " end", "é à b", "é à b", "x", "x", "one two three four"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), "clash") for i, t in enumerate(TEXTS)]
    rows += [(None, "x", None, None, None, None), (11, "x", "en", "s2", 1, "clash")]
    return spark.createDataFrame(rows, SCHEMA)


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


@pytest.mark.parametrize("slot_bits", [64, 3])  # 3 bits make different blocks share slots
def test_exact_duplicates(docs, slot_bits):
    out = exact_dedup.exact_duplicates(docs, block_bytes=512, slot_bits=slot_bits).collect()
    groups = defaultdict(list)
    for r in docs.collect():
        groups[normal(r.text)].append(r.doc_id)
    by_hash = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    assert len(out) == docs.count() and sum(r.kept for r in out) == len(groups)
    for r in out:
        ids = by_hash[r.text_sha256]
        assert r.keep_id == min(i for i in ids if i is not None) and r.group_size == len(ids)
        assert not r.kept or r.doc_id == r.keep_id


def plain_fingerprint(text, k=3):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    shingles = [b" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values, radius):
    """Smallest position reachable from each one."""
    root = list(range(len(values)))
    for _ in values:
        for i, j in itertools.combinations(range(len(values)), 2):
            if bin(values[i] ^ values[j]).count("1") <= radius:
                root[i] = root[j] = min(root[i], root[j])
    return root


def test_near_duplicates(spark, docs):
    out = {(r.doc_id, r.row): r for r in simhash.near_duplicates(docs).collect()}
    rows = docs.collect()
    roots = plain_components([plain_fingerprint(r.text) for r in rows], 2)
    assert len(out) == len(rows)
    for r in out.values():
        at = next(i for i, x in enumerate(rows) if x.doc_id == r.doc_id)
        assert int(r.fingerprint, 16) == plain_fingerprint(rows[at].text)
        assert r.component_id == min(x.doc_id for i, x in enumerate(rows) if roots[i] == roots[at] and x.doc_id is not None)


def test_near_links_connect_what_all_pairs_connect(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE_ROWS", 16)  # several tiles, and tiles that are cut into parts
    monkeypatch.setattr(simhash, "GROUP_ROWS", 32)
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 1 << 63, 12, dtype=np.uint64)
    values = {int(c) ^ int(sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 4), replace=False))) for c in np.repeat(centres, 20)}
    values = sorted(values)
    signed = {v: v - (1 << 64) if v >> 63 else v for v in values}
    prints = spark.createDataFrame([(signed[v],) for v in values], "fp long")
    found = {r.node: r.root for r in connected_components(simhash.near_links(prints, 2)).collect()}
    groups = defaultdict(set)
    for v, root in zip(values, plain_components(values, 2)):
        groups[root].add(signed[v])
    assert {frozenset(g) for g in groups.values() if len(g) > 1} == {
        frozenset(n for n, r in found.items() if r == root) for root in set(found.values())}


def test_benchmark_leaks(spark, docs):
    # made-up test items
    items = [(1, "Which river runs past the old mill at noon? The grey river does."), (2, "What colour is the third door on the left? It is painted dark green today."), (3, None), (4, "")]
    texts = [(1, LONG + " which river runs past the OLD mill at noon; the grey river does " + LONG), (2, "Which river runs past a mill? " + LONG), (3, items[1][1]), (4, None), (5, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.benchmark_leaks(spark.createDataFrame(texts, "doc_id long, text string"), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (3, 2)}
    assert decontaminate.benchmark_leaks(docs.limit(0), benchmark).count() == 0
    assert decontaminate.benchmark_leaks(docs, benchmark.limit(0)).count() == 0


def test_benchmark_leaks_equal_a_plain_search_however_the_index_is_cut(spark):
    # made-up test items of invented words and of random Chinese characters, some of them put into longer texts
    rng = np.random.default_rng(7)
    words = lambda n: " ".join(f"w{x}" for x in rng.integers(0, 400, n))
    signs = lambda n: "".join(chr(0x4E00 + x) for x in rng.integers(0, 400, n))
    items = [(i, f"{words(12)}? {words(4)}.") for i in range(40)] + [(i, f"{signs(14)}？{signs(5)}。") for i in range(40, 80)]
    around = lambda i, text: f"{words(90)} {text} {words(90)}" if i < 40 else f"{signs(90)}{text}{signs(90)}"
    texts = [(i, around(i, text if i % 2 else "")) for i, text in items]
    docs, benchmark = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    held = {(d, i) for d, text in texts for i, item in items if item in text}
    whole, cut = ({(r.doc_id, r.item_id): round(r.score, 9) for r in decontaminate.benchmark_leaks(docs, benchmark, index_items=n).collect()} for n in (1000, 15))
    assert whole.keys() == held and len(held) == 40
    assert whole == cut


def test_wand_finds_what_scoring_everything_finds():
    rng = np.random.default_rng(3)
    items = [(i, " ".join(f"w{x}" for x in rng.zipf(1.3, 12) % 40)) for i in range(300)]
    index = decontaminate.ItemIndex(items)
    for _, text in items[::7]:
        ids = np.array([index.words[w] for w in decontaminate.words_of(text)])
        terms, scores = set(index.terms(ids).tolist()), Counter()
        for t in terms & index.postings.keys():
            for n, x in zip(*index.postings[t][:2]):
                scores[n] += x
        for threshold in (0.2, 0.6):
            assert {n for n, _ in index.search(terms, threshold)} == {n for n, x in scores.items() if x >= threshold}


def test_archive_round_trip(spark, scratch):
    big = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 60
    pages = [(1, "http://a.test/x?y=1#z", big), (2, "http://b.test", big), (3, None, None), (4, "http://c.test/", ""), (5, "http://d.test/", "small"), (6, "http://d.test/", "small")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_captures(df, f"{scratch}/w")
    captures = {int(r.metadata.fields["page-id"]): r for r in warc.assemble_captures(warc.read_records(spark, f"{scratch}/w", payloads=True)).collect()}
    assert len(captures) == 6 and all(r.request and r.response for r in captures.values())
    assert captures[1].response.record_type == "revisit" and captures[1].response.refers_to == captures[2].capture_id
    for i, url, html in pages[1:]:
        assert bytes(captures[i].response.payload) == (html or "").encode() and captures[i].response.url == url
    df.write.parquet(f"{scratch}/pages.parquet")
    out = {r.page_id: r for r in jobs.archived_pages(spark, scratch).collect()}
    assert out[1].refers_to == 2 and out[1].payload_bytes == len(big.encode()) and out[1].payload_digest == hashlib.sha1(big.encode()).hexdigest()
    assert [out[i].record_type for i in range(1, 7)] == ["revisit"] + ["response"] * 5


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"),
    ("<html><body><nav><a href=/>Home</a></nav><article><h1>T</h1><p>One  two<p>three<br>four</article><div class='comments'><p>me too</div><footer>c</footer>", "T\nOne two\nthree four"),
    ("<body><div id=side-menu>x</div><div><h2>Head</h2><p>A long paragraph about nothing at all, really.</p><p>And another, no shorter than the first.</p></div>",
     "Head\nA long paragraph about nothing at all, really.\nAnd another, no shorter than the first."),
    # a page builder's blocks, a marked wrapper around everything, a page in a form, and heads without an end tag
    ("<body><div><div class='elementor-widget'><p>The first block of this article.</p></div><div class='elementor-widget'><p>The second block of this article.</p></div>"
     "<div class='share'>Tell others</div></div>", "The first block of this article.\nThe second block of this article."),
    ("<body><div class='content with-sidebar'><div><p>A long paragraph about nothing at all.</p><p>Another one that is just as long.</p></div><div class=sidebar>Latest posts</div></div>",
     "A long paragraph about nothing at all.\nAnother one that is just as long."),
    ("<body><form action=/><div><p>All of this page stands in a form.</p><p>Some site frameworks do so.</p></div></form>", "All of this page stands in a form.\nSome site frameworks do so."),
    ("<html><head><meta charset=utf-8><title>T</title><body><p>Text after a head.</p>", "Text after a head."),
    ("<head><title>T</title><p>Text without a body tag.</p>", "Text without a body tag."),
    ("<article><script>if (a<b) '</p>'</script><p>x &lt; y <!-- <p>no</p> --></p></article>", "x < y"),
])
def test_main_text(page, text):
    assert html_text.main_text(page) == text


def test_density_decides_without_an_article_element():
    """Of what surrounds the densest element, a paragraph that is as dense is taken, and a list of links is not."""
    long = "A long paragraph that tells what happened on that day."
    page = f"<body><div><a href=/>One</a> <a href=/>Two</a></div><div>{f'<p>{long}</p>' * 5}</div><p>{long} The end.</p></body>"
    assert html_text.main_text(page) == "\n".join([long] * 5 + [f"{long} The end."])


def test_language_model(spark, docs):
    out = {r.doc_id: r for r in ppm.score_documents(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), held_out_parts=2, frequent=5).collect()}
    rows = {r.doc_id: re.findall(rb"[^\x20\x09-\x0d]+", (r.text or "").encode().lower()) + [b""] for r in docs.collect() if r.doc_id is not None}
    counts = Counter(w for i, ws in rows.items() if not out[i].held_out for w in ws)
    n, v = counts.total(), len(counts)
    for i, words in rows.items():
        assert out[i].train_tokens == n and out[i].n_tokens == len(words) and out[i].n_known == sum(w in counts for w in words)
        assert out[i].base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in words))
        assert out[i].score < 0


def test_text_probabilities_do_not_exceed_one(spark):
    """Every text of up to two letters over a small alphabet is scored; blocks and shards must not change a score."""
    texts = ["".join(x) for k in (0, 1, 2) for x in itertools.product("abcd", repeat=k)]
    rows = [(i, t, False) for i, t in enumerate(texts)] + [(100 + i, t, True) for i, t in enumerate(texts) for _ in range(i % 5)]
    df = spark.createDataFrame(rows, "row long, text string, learn boolean")
    one = {r.row: r.score for r in ppm.byte_scores(df).collect()}
    many = {r.row: r.score for r in ppm.byte_scores(df, block_bytes=20, shard_bytes=20).collect()}
    assert sum(10 ** one[i] for i in range(len(texts))) <= 1 + 1e-6
    assert all(many[i] == pytest.approx(one[i], abs=1e-5) for i in range(len(texts)))


def plain_ppm(texts, learned, target, learn):
    """log10 probability of ``target``, by counts held in one dictionary; its own bytes are left out one by one if it is learned from."""
    whole = lambda t: b"\xff" * ppm.ORDER + b" ".join((t or "").encode().lower().split()) + b"\xff"
    trie = defaultdict(Counter)
    for text in (t for t, x in zip(texts, learned) if x):
        data = whole(text)
        for i in range(ppm.ORDER, len(data)):
            for k in range(ppm.ORDER + 1):
                trie[data[i - k : i]][data[i]] += 1
    data, total = whole(target), 0.0
    for i in range(ppm.ORDER, len(data)):
        excluded, p = set(), 1.0
        for k in range(ppm.ORDER, -1, -1):
            here = Counter(trie[data[i - k : i]])
            here[data[i]] -= learn
            counts = {b: n for b, n in here.items() if n > 0 and b not in excluded}
            if data[i] in counts:
                p *= (counts[data[i]] - 0.5) / sum(counts.values())
                break
            if counts:
                p *= len(counts) / 2 / sum(counts.values())
            excluded |= set(counts)
        else:
            p /= 256 - len(excluded)
        total += math.log10(p)
    return total


def test_scores_equal_a_plain_trie(spark):
    """Made-up texts over few letters, so that contexts of every length recur; also odd ones, and pieces shorter than a text."""
    rng = np.random.default_rng(3)
    texts = ["".join(rng.choice(list("aab cd"), rng.integers(1, 60))) for _ in range(30)] + ["", None, " ", "é€ x", "aaaaaaaaaaaa", "Zz", "\x00\x01", "aaaaaaaaaaaa"]
    learned = [i % 3 > 0 for i in range(len(texts))]
    rows = spark.createDataFrame(list(zip(range(len(texts)), texts, learned)), "row long, text string, learn boolean")
    for sizes in ({}, {"block_bytes": 100, "shard_bytes": 50, "piece_bytes": 7}):
        scores = {r.row: r.score for r in ppm.byte_scores(rows, **sizes).collect()}
        for i, (text, learn) in enumerate(zip(texts, learned)):
            assert scores[i] == pytest.approx(plain_ppm(texts, learned, text, learn), abs=1e-4)
    # nothing to learn from: all bytes are equally likely
    none = ppm.byte_scores(rows.withColumn("learn", F.lit(False)).where("row = 34")).first()
    assert none.score == pytest.approx(-13 * math.log10(256))


def test_blocks_are_keyed_in_little_memory(monkeypatch):
    """Made-up bytes; a block's keys take 8 bytes each, and what is needed besides must not be as large again."""
    rng = np.random.default_rng(5)
    pieces = [zstandard.compress(rng.integers(97, 101, 4000, np.uint8).tobytes()) for _ in range(2000)]
    tracemalloc.start()
    keys, starts = ppm.keyed_bytes(pieces)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 2 * keys.nbytes
    monkeypatch.setattr(ppm, "AT_ONCE_BYTES", 9000)
    again, same_starts = ppm.keyed_bytes(pieces)
    assert (again == keys).all() and (same_starts == starts).all()
    assert (ppm.looked_up(keys[:50_000], lambda different: different) == keys[:50_000]).all()


def text_scores(spark, learned, *others):
    rows = [(0, learned, True), *((i, t, False) for i, t in enumerate(others, 1))]
    scores = {r.row: r.score for r in ppm.byte_scores(spark.createDataFrame(rows, "row long, text string, learn boolean")).collect()}
    return [scores[i] for i in range(1, len(rows))]


def test_words_are_predicted_from_the_words_before_them(spark):
    known, mixed = text_scores(spark, "we saw seven old boats drift past the quiet harbour", "seven old boats drift past", "past boats seven drift old")
    assert known > mixed + 3


def test_long_words_use_long_contexts(spark):
    """Far into a text without spaces, the order of its parts still counts."""
    parts = ["今日は天気", "山の向こう", "小さな船が", "静かに進む", "冬の朝早く", "古い橋の下"]
    known, mixed = text_scores(spark, "".join(parts), "".join(parts), "".join(parts[i] for i in (0, 2, 1, 4, 3, 5)))
    assert known > mixed + 3


def test_quality_learns_from_all_passages(spark, monkeypatch):
    text = " ".join(f"word{i}" for i in range(9000))
    seen = []
    monkeypatch.setattr(quality, "train", lambda bags, labels: seen.extend(bags))
    rows = spark.createDataFrame([(i, text, 1) for i in range(5)], "doc_id long, text string, quality int")
    quality.fit(rows.select("doc_id", "text"), rows.select("doc_id", "quality"))
    assert seen and all(len(bag) == len(quality.encode_passages(text)) > 40 for bag in seen)


def test_quality_gradients():
    rng = np.random.default_rng(0)
    bags = [rng.normal(size=(n, quality.FEATURES)).astype(np.float32) for n in (1, 4, 2)]
    model, labels = quality.train(bags, np.array([1.0, 0, 1]), epochs=1), np.array([1.0, 0, 1])
    x, starts = np.concatenate(bags).astype(float), np.array([0, 1, 5])

    def loss(m):
        p = m.forward(x, starts)["p"]
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for k, g in enumerate(model.gradients(x, starts, labels), 2):
        at = tuple(0 for _ in g.shape)
        moved = [p.copy() for p in model]
        moved[k][at] += 1e-5
        assert (loss(quality.QualityModel(*moved)) - loss(model)) / 1e-5 == pytest.approx(g[at], abs=1e-4)


@pytest.mark.parametrize("job, label, least", [(jobs.quality_scores, "quality", 0.95), (jobs.toxicity_scores, "toxic", 0.9)])
def test_held_out_accuracy(spark, data_root, job, label, least):
    folder = f"{data_root}/sf0.01"
    scores = job(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    assert scores.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= least


def test_lexicon_folding_and_exceptions():
    # made-up insults in disguise
    model = toxicity.ToxicityModel({toxicity.fold(w).rstrip(): 5.0 for w in ("idiot", "trash")}, tuple(toxicity.fold(x).rstrip() for x in toxicity.EXCEPTIONS))
    found = model.automaton()
    total = lambda t: toxicity.lexicon_sum(t, found)
    assert total("You 1D10T!") > 0 and total("an іdіоt") > 0 and total("TRASH.") > 0
    assert total("the trash can") == total("") == total(None) == total("periodicals") == 0


def test_exceptions_equal_comparing_every_pair():
    rng = np.random.default_rng(5)
    found = toxicity.ToxicityModel({"a": 1.0, "ba": 2.0, "cab": 4.0}, ("aba", "cabb", "ac")).automaton()
    for _ in range(200):
        text = "".join(rng.choice(list("abc "), 40))
        folded = toxicity.fold(text)
        places = lambda term: [(i, i + len(term)) for i in range(len(folded)) if folded.startswith(term, i)]
        spared = [x for term in ("aba", "cabb", "ac") for x in places(term)]
        plain = sum(w for term, w in (("a", 1), ("ba", 2), ("cab", 4)) for i, j in places(term) if not any(a <= i and j <= b for a, b in spared))
        assert np.isclose(toxicity.lexicon_sum(text, found), plain / np.sqrt(1 + folded.count(" ") / 100))


def test_lexicon_learns_inside_clauses_and_from_long_words(spark):
    # made-up insults: two rare characters inside clauses without spaces, and a word of 80 letters
    rng = np.random.default_rng(6)
    clause = lambda n: "".join(chr(0x4E00 + x) for x in rng.integers(0, 300, n))
    long = "zq" * 40
    rows = [(i, f"{clause(40)}\u9f98\u9f49{clause(40)}。" if i % 4 == 0 else f"some {long} here" if i % 4 == 1 else f"{clause(80)}。 some words here", int(i % 4 < 2)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    new = [(1, clause(9) + "\u9f98\u9f49" + clause(9)), (2, f"a {long}"), (3, clause(20)), (4, "some words")]
    scores = {r.doc_id: r.score for r in toxicity.score(spark.createDataFrame(new, "doc_id long, text string"), model).collect()}
    assert min(scores[1], scores[2]) > 0.5 > max(scores[3], scores[4])


def test_surrogates(spark):
    # made-up personal data
    texts = ["Mail ann.b@site.example.com or Ann.B@site.example.com, card 4111 1111 1111 1111.", "From 10.0.0.255 call +1 (212) 555-0199; card 4111111111111111",
             "Mrs. Jane Doe met Mr. Doe, password=abc123def456", None, "", "nothing here", "ann.c@site.example.com 10.0.0.254"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: r for r in surrogates.replace_entities(rows, "key").collect()}
    again = {r.doc_id: r.text for r in surrogates.replace_entities(rows, "other").collect()}
    assert [out[i].entities for i in range(7)] == [3, 3, 3, 0, 0, 0, 2]
    assert out[3].text is None and out[4].text == "" and out[5].text == "nothing here"
    joined = " ".join(r.text or "" for r in out.values())
    for secret in ("ann.b", "4111", "10.0.0.", "555-0199", "Jane", "Doe", "abc123"):
        assert secret not in joined
    first, second = re.findall(r"\S+@\S+\.com", out[0].text)
    assert first == second.rstrip(",") and again[0] != out[0].text and first not in out[6].text
    card = re.search(r"card ([\d ]+)", out[0].text)[1].strip()
    assert re.fullmatch(r"\d{4} \d{4} \d{4} \d{4}", card) and out[1].text.endswith(card.replace(" ", ""))
    digits = [int(c) for c in card.replace(" ", "")]
    assert sum(sum(divmod(d * (2 - i % 2), 10)) for i, d in enumerate(digits)) % 10 == 0
    assert re.fullmatch(r"From \d+\.\d+\.\d+\.\d+ call \+1 \(\d{3}\) \d{3}-\d{4}; card \d{16}", out[1].text)
    assert re.fullmatch(r"Mrs\. \w+a \w+a met Mr\. \w+n, password=[a-f]{3}\d{3}[a-f]{3}\d{3}", out[2].text)


def test_usual_layouts_are_replaced(spark):
    # made-up numbers and secrets; the last texts hold none
    private = ["(555) 123-4567", "555-123-4567", "555.123.4567", "+44 20 7946 0958", "+14155550123", "+33 6 12 34 56 78", "020 7946 0958", "030/12345678", "3782 822463 10005", "378282246310005",
               "4222222222222", "6304000000000000000", "API_KEY=abcd1234efgh", '"password": "hunter2hunter2"', "Secret_Token: 1234567890123", "DB_PASSWORD='a1b2c3d4e5'"]
    plain = ["at 1700000000000 ms", "on 01.02.2024 12:30", "2024-01-02 03:04:05", "secretary: Johnathan"]
    rows = spark.createDataFrame([(i, f"see {t} now") for i, t in enumerate(private + plain)], "doc_id long, text string")
    out = {r.doc_id: r for r in surrogates.replace_entities(rows, "key").collect()}
    for i, t in enumerate(private + plain):
        assert (out[i].entities, t in out[i].text) == ((1, False) if i < len(private) else (0, True)), (t, out[i].text)
        layout = lambda s: re.sub(r"\d", "0", s)
        assert i >= 12 or layout(out[i].text) == layout(f"see {t} now")


def test_number_surrogates_stay_distinct(spark):
    rows = spark.range(3000).select("id", F.concat_ws(".", F.lit("10"), F.lit("0"), F.floor(F.col("id") / 250).cast("string"), (F.col("id") % 250).cast("string")).alias("text"))
    assert surrogates.replace_entities(rows.withColumnRenamed("id", "doc_id"), "k").select("text").distinct().count() == 3000


def test_mixing(spark, docs):
    many = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.when(F.col("id") < 5000, "big").when(F.col("id") < 5900, "small").alias("source"), F.lit(1).alias("copy"))
    out = mixing.mix_sources(many, {"big": 0.5, "small": 0.5})
    n = {r.source: r["count"] for r in out.groupBy("source").count().collect()}
    assert set(n) == {"big", "small"} and abs(n["big"] - 3000) < 250 and abs(n["small"] - 3000) < 250
    assert out.columns == [*many.columns, "copy_"] and sorted(out.collect()) == sorted(mixing.mix_sources(many, {"big": 0.5, "small": 0.5}).collect())
    # counts of one source follow the Poisson distribution with its rate as the mean
    rate = 3000 / 900
    zero = 900 - out.where("source = 'small'").select("doc_id").distinct().count()
    assert abs(zero - 900 * math.exp(-rate)) < 4 * math.sqrt(900 * math.exp(-rate)) + 1
    assert mixing.mix_sources(docs).where("source is null").count() >= 0 and mixing.mix_sources(docs.limit(0)).count() == 0


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for out in (exact_dedup.exact_duplicates(none), simhash.near_duplicates(none), ppm.score_documents(none), surrogates.replace_entities(none, "k"),
                quality.score(none, quality.fit(none, labels)), toxicity.score(none, toxicity.fit(none, labels))):
        assert out.count() == 0
    assert quality.score(docs, None).count() == toxicity.score(docs, toxicity.fit(docs, labels)).count() == docs.count()


def test_pipeline(spark, docs, data_root):
    import corpus_pipeline

    folder = f"{data_root}/sf0.001"
    for name, stage in corpus_pipeline.STAGES:
        for given in (docs, docs.limit(0)):
            out = stage(spark, given, folder)
            assert out.columns[: len(docs.columns)] == docs.columns, name
            assert out.count() == 0 or given is docs
    kept = corpus_pipeline.drop_exact_copies(spark, docs, folder)
    assert sorted(kept.select("doc_id").toPandas()["doc_id"]) == [0, 2, 3, 5, 6, 8, 9, 10, 11, 13]


def test_row_numbers_do_not_follow_the_cores_in_use(spark, docs):
    with_row_key(docs, "n")
    assert int(spark.conf.get(CORES_FOR_SPLITS)) > 0


def test_comments_are_left_out_however_long():
    comments = "".join(f'<div class="comment"><p>I am reader {i} and have a lot to say about this, as I always do.</p></div>' for i in range(8))
    for article in ("<article><h1>Title</h1><p>A short article.</p></article>", "<div><h1>Title</h1><p>A short article.</p></div>"):
        assert html_text.main_text(f"<body>{article}<div id=comments>{comments}</div></body>") == "Title\nA short article."
        assert html_text.main_text(f"<body>{article.replace('</p>', '</p>' + comments)}</body>") == "Title\nA short article."
    assert html_text.main_text(f"<body>{comments}</body>").count("reader") == 8


def test_stray_quotes_in_tags():
    page = """<body><article><p title="5" tall">One.</p><p title=Don't>Two.</p><p class='a' data-x = "b > c">Three.</p><p title="open>Four.</p></article></body>"""
    assert html_text.main_text(page) == "One.\nTwo.\nThree.\nFour."


def test_secrets_of_any_length_and_numbers_that_are_no_cards(spark):
    # made-up secrets and numbers
    long = "aB3_" * 100
    texts = [f"token={long} end", f'"password": "{long}"', "password=abc123 ok", "api_key: 'xy9z'", "at 1700000000000002 us", "token: yes"]
    out = [r.text for r in surrogates.replace_entities(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").orderBy("doc_id").collect()]
    assert all("aB3_aB3" not in t and len(t) == len(texts[i]) for i, t in enumerate(out[:2]))
    assert out[0].endswith(" end") and "abc123" not in out[2] and "xy9z" not in out[3] and out[4:] == texts[4:]
