"""Each text operator against its plain statement, on small made-up rows with odd cases."""

import hashlib
import os
import random

import numpy as np
import plain
import pytest
from pyspark.sql import functions as F

from termledger.llm import bpe, exact_dedup, language_model, mixing, quality_classifier, quality_rules, repeated_passages, simhash, url_filters, warc

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, id string, size string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice(["th", "er", "an", "ou", "é", "st", "B"]) for _ in range(rng.randint(1, 4)))
    prose = lambda n: " ".join(word() for _ in range(n))
    long = prose(3000)
    passage = prose(80)
    out = [prose(rng.randint(1, 150)) for _ in range(60)]
    out += [None, "", " \n\t ", "one", "one", "ONE  one", long, long + " end", "a" * 900, "x\x85y z\xa0w", passage, prose(20) + " " + passage + " " + prose(20), passage + passage]
    out += [out[0].replace(" ", "\n"), out[1].upper(), "same line\nsame line\n\n\nsame line", "# & | <p> 100% $5 *", long[:5000] + "changed" + long[5000:]]
    return list(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with null sources and columns whose names clash with those that the operators use."""
    rows = [(i, t, None, [None, "a", "b", "c", "a"][i % 5], None, "x", "y", "z") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def by_id(df, *columns):
    return {r[0]: tuple(r)[1:] for r in df.select("doc_id", *columns).collect()}


def test_quality_counts(docs, texts):
    got = by_id(quality_rules.judge_documents(docs), *quality_rules.STATISTICS)
    assert got == {i: plain.quality_counts(t) for i, t in texts}


def test_a_small_bad_host_is_shrunk_and_a_large_bad_one_goes(spark):
    judged = spark.createDataFrame([("bad", k < 95) for k in range(100)] + [("good", k < 5) for k in range(900)] + [("tiny", True)], "host string, base_failed boolean")
    rates = {r.host: r.host_failure_rate for r in quality_rules.host_failure_rates(judged).collect()}
    assert rates["good"] < 0.05 < rates["tiny"] < 1 and rates["bad"] > 0.9


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.pmod(F.crc32(text), F.lit(3)).cast("string")])
def test_exact_copies(docs, texts, digest):
    """A good digest, and one so weak that most hits are different texts."""
    got = by_id(exact_dedup.find_copies(docs, digest=digest), "keep_id", "group_size", "kept", "text_sha256")
    assert got == plain.exact_groups(texts)


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.lit("all")])
def test_a_copy_without_an_id_does_not_stay_for_one_with_an_id(spark, digest):
    frame = spark.createDataFrame([(None, "same text"), (4, "same text"), (2, "same  text"), (None, "alone")], "doc_id long, text string")
    got = {tuple(r) for r in exact_dedup.find_copies(frame, digest=digest).select("doc_id", "keep_id", "group_size", "kept").collect()}
    assert got == {(None, 2, 3, False), (4, 2, 3, False), (2, 2, 3, True), (None, None, 1, True)}


def test_each_text_leaves_exact_deduplication_once(spark):
    """Rows that come twice, with and without an id, and an id that has two texts, one of them a copy."""
    rows = [(1, "twice"), (1, "twice"), (None, "twice"), (None, "no id"), (None, "no id"), (3, "twice"), (3, "own text"), (4, None), (5, "")]
    kept = exact_dedup.keep_first_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, "twice"), (None, "no id"), (3, "own text"), (4, None)], key=str)


def test_near_duplicates(docs, texts):
    prints = {i: plain.simhash(t) for i, t in texts}
    groups = plain.components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    got = by_id(simhash.group_near_duplicates(docs), "fingerprint", "component_id")
    assert got == {i: (f"{prints[i]:016x}", groups[i]) for i in prints}


def test_trie_join_finds_all_close_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 40, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (400, 2)).astype(np.uint64)
    keys = np.unique(np.concatenate([centres, centres[rng.integers(0, 40, 400)] ^ flips[:, 0] ^ flips[:, 1]]))
    a, b = simhash.trie_pairs(keys, keys, 2)
    near = np.bitwise_count(keys[:, None] ^ keys[None, :]) <= 2
    assert sorted(zip(a.tolist(), b.tolist())) == sorted(map(tuple, np.argwhere(near).tolist()))
    # Dealt over many top nodes, the links connect the same groups.
    from termledger.llm.components import connected_components

    distinct = spark.createDataFrame([(int(k),) for k in keys.view(np.int64)], "fp long")
    roots = {r.node: r.root for r in connected_components(simhash.near_links(distinct, 2, leaves_per_node=16)).collect()}
    want = plain.components(keys.view(np.int64).tolist(), lambda x, y: ((x ^ y) & (2**64 - 1)).bit_count() <= 2)
    assert {k: roots.get(k, k) for k in want} == want


def test_mix_comes_near_the_targets(docs, texts):
    got = by_id(mixing.mix_sources(docs), "size", "target", "taken")
    source = {i: [None, "a", "b", "c", "a"][i % 5] for i, _ in texts}
    sizes, taken = {}, {}
    for i, (size, _, took) in got.items():
        sizes[source[i]] = sizes.get(source[i], 0) + size
        taken[source[i]] = taken.get(source[i], 0) + took
        assert took in {0, size, 2 * size, 3 * size}
    want = plain.targets(sizes)
    for i, (_, target, _) in got.items():
        assert target == pytest.approx(want[source[i]])
    for s in sizes:
        assert abs(taken[s] - want[s]) <= max(got[i][0] for i in got if source[i] == s)
    copies = {r.doc_id: r["count"] for r in mixing.mixed_documents(docs).groupBy("doc_id").count().collect()}
    assert copies == {i: took // size for i, (size, _, took) in got.items() if took}


def test_repeated_passages(docs, texts):
    raw = [(t or "").encode() for _, t in texts]
    got = by_id(repeated_passages.remove_repeated_passages(docs), "kept", "n_bytes", "n_removed", "n_spans")
    want = {i: (left, len(r), len(r) - len(left), runs) for (i, _), r, (left, runs) in zip(texts, raw, plain.repeated_bytes(raw, 200))}
    assert {i: (bytes(g[0]), *g[1:]) for i, g in got.items()} == want
    assert any(w[2] for w in want.values())


def test_bpe_equals_the_library_and_decodes(docs, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    definition = bpe.word_vocabulary()
    encoded = bpe.encode_documents(docs, definition)
    ids = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in texts}
    assert {i: v[0] for i, v in by_id(encoded, "ids").items()} == ids
    decoded = {i: library.decode(x, skip_special_tokens=False) for i, x in ids.items()}
    assert {i: v[0] for i, v in by_id(bpe.decode_documents(encoded, definition), "text").items()} == decoded
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    got = by_id(bpe.token_digests(docs, definition), "n_tokens", "ids_sha256", "decoded_sha256")
    assert got == {i: (len(x), digest(" ".join(map(str, x))), digest(decoded[i])) for i, x in ids.items()}
    words = bpe.WordBpe(definition)
    for t in ["Σ ΟΔΥΣΣΕΥΣ", "İ", "a<|endoftext|>b", "日本 語", "don't WE'LL", "é́", "՘ Ᲊ"]:
        assert words.encode(t) == library.encode(t, add_special_tokens=False).ids


def test_archives_give_back_every_page(spark, tmp_path):
    body = "<p>é\r\n\r\nWARC/1.1</p>" * 9
    pages = [(5, "http://a/x y", body), (3, None, body), (4, "http://b", body + "!"), (1, "http://c", "short"), (2, "http://c", "short"), (6, "http://d", None)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(frame, str(tmp_path / "w"))
    records = warc.read_archives(spark, str(tmp_path / "w"))
    assert {r.page_id: r.payload for r in records.where("record_type = 'response'").collect()} == {3: body, 4: body + "!", 1: "short", 2: "short", 6: ""}
    resolved = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in warc.resolve_revisits(records).collect()}
    size = lambda t: (len((t or "").encode()), hashlib.sha256((t or "").encode()).hexdigest())
    assert resolved == {i: (*size(t), *(("revisit", 3) if i == 5 else ("response", None))) for i, _, t in pages}


def test_archives_are_limited_by_bytes(spark, tmp_path):
    """Against a plain grouping of payloads, over repeated pages, equal payloads and pages of very different sizes."""
    rng = random.Random(5)
    bodies = [rng.choice("abcdé") * rng.choice([10, 99, 100, 3000, 40_000]) for _ in range(60)]
    pages = [(i, "http://a", rng.choice(bodies)) for i in range(200)]
    frame = spark.createDataFrame(pages + pages[:3], "page_id long, url string, html string").withColumn("payload", F.lit("unused"))
    warc.write_archives(frame, str(tmp_path / "w"), archive_bytes=100_000)
    records = warc.read_archives(spark, str(tmp_path / "w"))
    files = spark.read.format("binaryFile").load(str(tmp_path / "w")).count()
    assert files >= sum(len(b.encode()) for _, _, b in pages) // 200_000
    first = {}
    for i, _, body in pages:
        first.setdefault(body, i)
    want = [(i, len(b.encode()), first[b] if len(b.encode()) >= 100 and first[b] != i else None) for i, _, b in pages + pages[:3]]
    got = [(r.page_id, r.payload_bytes, r.refers_to) for r in warc.resolve_revisits(records).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


@pytest.mark.parametrize("order", [2, 3])
def test_language_scores(docs, texts, order):
    """Against counts of word n-grams kept in dictionaries, with those of the scored text taken off."""
    from collections import Counter
    from math import log

    words = {i: plain.WORD.findall(t or "") for i, t in texts}
    counts = {i: Counter(tuple(w[a - k : a]) for a in range(1, len(w) + 1) for k in range(min(order, a) + 1)) for i, w in words.items()}
    everywhere = sum(counts.values(), Counter())

    def score(gram, own):
        others = lambda g: everywhere[g] - own[g]
        if not gram:
            return -log(others(()))
        return log(others(gram) / others(gram[:-1])) if others(gram) else log(0.4) + score(gram[1:], own)

    got = by_id(language_model.score_documents(docs, order=order), "n_words", "log_score")
    for i, w in words.items():
        want = sum(score(tuple(w[max(0, a - order) : a]), counts[i]) for a in range(1, len(w) + 1))
        assert got[i] == (len(w), pytest.approx(want, abs=1e-6))


def test_language_scores_know_word_order(spark):
    """The same words in an order that one other text has, and in one that none has."""
    rows = [(1, "the old ship left the quiet harbour"), (2, "the old ship left the quiet harbour"), (3, "harbour the left old quiet ship the")]
    got = by_id(language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string")), "mean_score")
    assert got[1] == got[2] and got[1][0] > got[3][0] + 0.5


def test_quality_scores_tell_held_out_junk_from_prose(spark):
    rng = random.Random(1)
    rows = [(k, " ".join(rng.choice(["the", "of", "ship", "house"]) + ("&&&" if k % 3 == 0 else "") for _ in range(60)), int(k % 3 > 0)) for k in range(300)]
    frame = spark.createDataFrame(rows + [(1000, None, None)], "doc_id long, text string, quality int")
    got = quality_classifier.classify_quality(frame, frame.where("doc_id % 2 = 0")).collect()
    quality = {r[0]: r[2] for r in rows}
    held = [r for r in got if r.held_out and r.doc_id in quality]
    assert len(got) == 301 and len(held) > 30 and all(0 <= r.score <= 1 for r in got)
    assert sum(r.predicted == quality[r.doc_id] for r in held) >= 0.95 * len(held)


def test_captures_are_judged_by_the_list_of_their_day(spark):
    changes = spark.createDataFrame(
        [("Bad.com", "ads", "2024-01-01", "add"), ("bad.com", "ads", "2024-01-05", "add"), ("bad.com", "ads", "2024-02-01", "remove"), ("sub.bad.com", "adult", "2024-01-20", "add"), (None, "ads", "2024-01-01", "add")],
        "domain string, category string, changed_on string, action string",
    ).withColumn("changed_on", F.to_date("changed_on"))
    captures = spark.createDataFrame(
        [(1, "http://bad.com/x", "2023-12-31"), (2, "http://u@A.BAD.com:80/", "2024-01-31"), (3, "https://sub.bad.com", "2024-02-01"), (4, "http://sub.bad.com?q", "2024-01-25"), (5, "http://notbad.com", "2024-01-10"), (6, None, "2024-01-10"), (7, "http://bad.com", None)],
        "page_id long, url string, fetched_at string",
    ).withColumn("fetched_at", F.to_timestamp("fetched_at"))
    got = {r.page_id: r.categories for r in url_filters.filter_captures(captures, changes).collect()}
    assert got == {1: [], 2: ["ads"], 3: ["adult"], 4: ["ads", "adult"], 5: [], 6: [], 7: []}


def test_empty_tables(spark, docs, tmp_path):
    none = docs.limit(0)
    for result in (
        quality_rules.judge_documents(none), exact_dedup.find_copies(none), simhash.group_near_duplicates(none), mixing.mix_sources(none), mixing.mixed_documents(none),
        repeated_passages.remove_repeated_passages(none), bpe.encode_documents(none, bpe.word_vocabulary()), language_model.score_documents(none),
        quality_classifier.classify_quality(none, none.select("doc_id", F.lit(1).alias("quality"))),
    ):
        assert result.count() == 0
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "w"))
    assert warc.resolve_revisits(warc.read_archives(spark, str(tmp_path / "w"))).count() == 0


def test_null_ids_and_repeated_rows_do_not_break(spark):
    """Rows without an id, and a row that comes twice."""
    text = "some words to read here " * 30
    frame = spark.createDataFrame([(1, text, "a"), (1, text, "a"), (None, text, None), (None, None, None), (2, text + "x", "a")], "doc_id long, text string, source string").withColumns({"lang": F.lit("en"), "n_chars": F.length("text")})
    for result in (quality_rules.judge_documents(frame), exact_dedup.find_copies(frame), simhash.group_near_duplicates(frame), mixing.mix_sources(frame)):
        assert result.count() == 5
    for result in (quality_rules.keep_good_documents(frame), exact_dedup.keep_first_copies(frame), simhash.keep_one_of_near_duplicates(frame), mixing.mixed_documents(frame)):
        assert result.columns == frame.columns and result.count() >= 0


def test_lines_and_words_made_to_collide_are_told_apart(spark):
    """Two long patterns of two letters whose sums of powers are equal modulo 2^64, made up for the test."""
    a = "a"
    while len(a) < 2048:
        a += a.translate(str.maketrans("ab", "ba"))
    b = a.translate(str.maketrans("ab", "ba"))
    rows = [(1, f"{a}\n{b}\n{a}"), (2, f"{a} x y {b} x y"), (3, f"{a}\n{b}")]
    got = by_id(quality_rules.judge_documents(spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, source string")), *quality_rules.STATISTICS)
    assert got == {i: plain.quality_counts(t) for i, t in rows}


def test_host_of_an_address_without_a_name(spark):
    urls = ["http://[::1]/", "https://u:p@[2001:db8::7]:8080/x", "http://a.b:80/", "http://"]
    frame = spark.createDataFrame([(u,) for u in urls], "url string")
    assert [r[0] for r in frame.select(url_filters.host_of(F.col("url"))).collect()] == ["[::1]", "[2001:db8::7]", "a.b", None]
