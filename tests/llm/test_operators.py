"""Corpus operators on small made-up rows, against brute force, exact round trips and held-out texts."""

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ridelens.llm.common import stage
from ridelens.llm import (chat, language_model, mixing, near_copies, packing, passages, quality, search, toxicity,
                          url_rules)

DOCS = "doc_id long, text string, lang string, source string, score double"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def prose(seed: int, n: int) -> str:
    """Made-up sentences; two seeds share no long run of words."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(n)]
    return " ".join(w + "." if i % 9 == 8 else w for i, w in enumerate(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: null, empty and long texts, exact repeats, null keys, and a column that results also use."""
    rows = [(i, prose(i, 80 + 7 * i), "en", f"s{i % 3}", 0.5) for i in range(40)]
    rows += [(100, None, None, None, None), (101, "", "en", "s1", 1.0), (102, prose(102, 20_000), "de", None, 1.0),
             (103, " \n\t ", "en", "s0", 0.0), (103, " \n\t ", "en", "s0", 0.0), (104, "Ünï <|endoftext|> çédille’s a\\b", "fr", "s2", None)]
    return spark.createDataFrame(rows, DOCS).repartition(3, "doc_id").cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_packing_places_every_token_once(docs, empty):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(TOKENIZER)
    pieces = packing.pack_documents(docs, TOKENIZER, max_tokens=256).collect()
    found, windows = defaultdict(list), defaultdict(list)
    for p in pieces:
        found[p.doc_id].append((p.start, np.frombuffer(p.token_ids, "<u4").tolist()))
        windows[p.sequence_id].append((p.offset, p.length))
        assert p.length == len(p.token_ids) // 4 > 0
    for row in docs.dropDuplicates(["doc_id"]).collect():
        want = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [2]
        got = sorted(found[row.doc_id], key=lambda x: x[0])
        copies = 2 if row.doc_id == 103 else 1
        assert [i for _, ids in got for i in ids] == want * copies
    lengths = []
    for spans in windows.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        lengths.append(at)
    assert max(lengths) <= 256
    padding = sum(256 - n for n in lengths if n & (n - 1))
    assert padding < 0.03 * sum(lengths)
    assert packing.pack_documents(empty, TOKENIZER).count() == 0


def test_token_ids_come_from_parts_that_are_encoded_once():
    with open(TOKENIZER, encoding="utf-8") as f:
        cache = packing.PartIds(f.read())
    # made up for the test: case, contractions, signs, and words that can't be cut
    texts = ["Hello hello, HELLO! (hello) hello...", "", " they'll don't ''s x'Re ÉTÉ été× 2024\n", "漢字, <|endoftext|> <|ENDOFTEXT|> H\u0331a a\u00a0b \x1c"]
    want = [cache.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in cache.texts([text.encode() for text in texts])] == want
    cache.clear()
    computed, compute = [], cache.compute
    cache.compute = lambda part: computed.append(part) or compute(part)
    cache.texts([texts[0].encode()])
    assert sorted(p for p in computed if p.strip()) == [b"!", b"(", b")", b",", b"...", b"hello"]


def test_cuts_cost_the_least():
    rng = random.Random(5)
    for _ in range(50):
        points = [0, *sorted(rng.sample(range(1, 60), 20)), 60]
        points = np.array(sorted({*points, *range(0, 61, 10)}))
        costs = np.array([0] + [rng.choice([0, 2, 8]) for _ in points[1:]])
        best = [0] + [math.inf] * (len(points) - 1)
        for j in range(1, len(points)):
            best[j] = min(best[i] + 16 - (points[j] - points[i]) + costs[j] for i in range(j) if points[j] - points[i] <= 16)
        cuts = packing.choose_cuts(points, costs, 16)
        cost = dict(zip(points.tolist(), costs.tolist()))
        assert sum(16 - (b - a) + cost[b] for a, b in zip([0, *cuts], cuts)) == best[-1]


def test_repeated_passages_are_cut_from_later_documents(spark, docs, empty):
    shared = prose(900, 70)
    rows = [(200, prose(1, 100) + " " + shared + " " + prose(2, 60)), (201, prose(3, 33) + "\n" + shared), (202, prose(4, 90)),
            (203, shared + " tail"), (204, "é " + prose(5, 50))]
    small = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = passages.repeated_passages(small).collect()
    assert {(r.doc_id, r.first_doc_id) for r in found} == {(201, 200), (203, 200)}
    assert all(r.words >= 50 for r in found)
    cut = {r.doc_id: r.text for r in passages.cut_passages(small).collect()}
    assert [cut[i] == t for i, t in rows] == [True, False, True, False, True]
    assert cut[201].startswith(prose(3, 33)) and len(cut[201].split()) < 33 + 20
    odd = passages.cut_passages(docs)
    assert odd.columns == docs.columns and odd.count() == docs.count()
    assert passages.cut_passages(empty).count() == 0


def test_monotonous_passages_are_found(spark):
    dull, pairs = "Heti " * 55, "la di " * 40  # the rolling hash stands still or cycles here
    rows = [(1, prose(1, 90) + " " + dull + prose(2, 40)), (2, prose(3, 61) + " x" + dull + prose(4, 20)),
            (3, pairs + prose(5, 50)), (4, prose(6, 30) + "\n" + pairs), (5, prose(7, 200))]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(2, 1), (4, 3)} <= {(r.doc_id, r.first_doc_id) for r in found}
    assert 5 not in {r.doc_id for r in found}


def test_texts_of_common_phrases_stay_whole(spark):
    phrases = [prose(1000 + i, 12) for i in range(40)]
    rows = [(i, prose(i, 40) + " " + p + " " + prose(100 + i, 40)) for i, p in enumerate(phrases)]
    rows += [(50, " ".join(phrases)), (51, prose(51, 30) + " " + " ".join(phrases[5:15]))]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.first_doc_id) for r in found] == [(51, 50)]  # only there does one place hold it all


def test_runs_of_chunks_cover_every_long_stretch():
    rng = np.random.default_rng(5)
    counts = np.array([30, 0, 1, 25])
    words, digests = rng.integers(1, 9, 56), rng.integers(0, 1 << 63, 56, dtype=np.uint64)
    digests[40:50] = digests[10:20]
    first, last = passages.chunk_runs(words, counts, 20)
    assert all(words[a:b + 1].sum() >= 20 for a, b in zip(first, last))
    for lo, hi in ((0, 30), (30, 31), (31, 56)):
        for a in range(lo, hi):
            for b in range(a, hi):
                inside = {c for x, y in zip(first, last) if a <= x and y <= b for c in range(x, y + 1)}
                assert inside == (set(range(a, b + 1)) if words[a:b + 1].sum() >= 20 else set())
    same = passages.run_digests(digests, np.array([10, 40, 11]), np.array([19, 49, 19]))
    assert same[0] == same[1] != same[2]


def test_chunks_survive_insertions():
    text = prose(7, 500).encode()
    chunks = lambda b: {b[x:y] for x, y in zip(*passages.chunk_bounds(np.frombuffer(b, np.uint8))[:2])}
    before, after = chunks(text), chunks(text[:300] + b" inserted words " + text[300:])
    assert len(before - after) <= 3
    slow, h = [], 0
    for byte in text:
        h = (2 * h + int(passages.GEAR[byte])) & 0xFFFF
        slow.append(h)
    assert passages.gear_hash(np.frombuffer(text, np.uint8)).tolist()[16:] == slow[16:]


def test_top_k_equals_brute_force(spark):
    rng = random.Random(3)
    rows = [(i, [rng.choice([0.0, 0.5, -0.25, 1.0]) for _ in range(6)]) for i in range(60)]
    rows += [(70, None), (71, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (80, [float("nan")] * 6), (5, rows[5][1])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    vectors = vectors.select("vec_id", search.sparse_terms(F.col("embedding")).alias("terms"))
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in search.exact_top_k(vectors, F.col("vec_id") % 10 == 0, 3).collect()}
    want, ints = {}, {i: [math.floor(256 * x) for x in v] for i, v in rows[:60]}
    for q in range(0, 60, 10):
        best = sorted((-sum(a * b for a, b in zip(ints[q], v)), i) for i, v in ints.items() if i != q)[:3]
        want |= {(q, k + 1): (i, -s) for k, (s, i) in enumerate(best)}
    assert got == want
    assert search.exact_top_k(vectors.limit(0), F.lit(True)).count() == 0


def test_longest_url_rule_wins(spark):
    rules = [("allow", "com", "/"), ("block", "a.com", "/x/"), ("allow", "a.com", "/x/y"), ("block", "b.a.com", "/"), ("block", "com", "/x/")]
    urls = ["http://a.com/x/1", "HTTP://A.Com/x/yes?q", "http://b.a.com/z", "http://c.com/x/", "http://c.com/x", "http://c.com",
            "http://acom/x/", None, "", "no scheme", "http://a.com:80/x/", "x://q?u=http://a.com/x/"]
    table = spark.createDataFrame([(u,) for u in urls], "url string")
    got = [tuple(r.j) for r in table.coalesce(1).select(url_rules.judge_urls(spark, F.col("url"), rules).alias("j")).collect()]
    for url, (host, path, rule, verdict) in zip(urls, got):
        m = re.search(r"://([^/?#]*)([^?#]*)", url or "")
        assert (host, path) == ((m[1].lower(), m[2]) if m else ("", ""))
        fits = [(len(h + p), h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert (rule, verdict) == (max(fits)[1:] if fits else (None, "allow"))


def test_mix_meets_targets_and_reruns_agree(docs, empty):
    rows = mixing.mix_sources(docs).select("doc.doc_id", "doc.source", "size", "source_size", "target", "copies", "taken").collect()
    assert len(rows) == docs.count()
    groups = defaultdict(list)
    for r in rows:
        groups[r.source].append(r)
        assert r.taken == r.size * r.copies <= 3 * r.size
    for own in groups.values():
        assert own[0].source_size == sum(r.size for r in own)
        assert own[0].target <= 3 * own[0].source_size
    assert sum(own[0].target for own in groups.values()) == pytest.approx(sum(r.size for r in rows))
    for source in ("s0", "s1", "s2"):
        assert sum(r.taken for r in groups[source]) == pytest.approx(groups[source][0].target, rel=0.1)
    again = mixing.mix_sources(docs.repartition(5)).select("doc.doc_id", "taken").collect()
    assert Counter((r.doc_id, r.taken) for r in rows) == Counter(map(tuple, again))
    repeated = mixing.repeat_documents(mixing.mix_sources(docs))
    assert repeated.columns == docs.columns and repeated.count() == sum(r.copies for r in rows)
    assert mixing.mix_sources(empty).count() == 0


def test_mix_fills_the_target_past_a_huge_document(spark):
    rows = [(i, f"a b{i} c", "many") for i in range(5000)] + [(5000, "long " * 20_000, "many")]
    rows += [(6000 + i, "word " * 1000, "other") for i in range(25)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(1, 3))
    many = mixed.where("doc.source = 'many'").agg(F.sum("taken"), F.first("target")).first()
    assert tuple(many) == (15_000, 15_000)


def test_mix_skips_bins_in_which_nothing_fits(spark, monkeypatch):
    # made-up source: equal documents and some empty ones, so that less than a document but more than the mean stays free
    rounds = []
    monkeypatch.setattr(mixing, "stage", lambda df, purpose: (rounds.append(purpose), stage(df, purpose))[1])
    rows = [(i, "a b c d e f g h i j" if i % 4 else "", "many") for i in range(20_000)] + [(30_000, "w " * 37_503, "other")]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(1, 1))
    taken = {r[0]: r[1:] for r in mixed.groupBy("doc.source").agg(F.sum("taken"), F.first("target")).collect()}
    assert 0 <= taken["many"][1] - taken["many"][0] < 10
    assert rounds.count("mix-later") <= 3


def test_mix_takes_a_source_whole_when_its_target_rounds_to_it(spark):
    rows = [(10 * s + i, "word", f"s{s}") for s, n in enumerate((9, 10, 10)) for i in range(n)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(1,))
    assert {r[0]: r[1] for r in mixed.groupBy("doc.source").agg(F.sum("taken")).collect()} == {"s0": 10, "s1": 10, "s2": 10}


def test_chats_fold_and_read_back(spark):
    # made-up conversation whose texts hold the template's own control strings
    log = [(1, 1, 1, "user", "delta", "helo"), (1, 2, 1, "user", "edit", r"a</turn>\<b"), (1, 3, 2, "assistant", "delta", "draft"),
           (1, 5, 2, "assistant", "delta", "<says>"), (1, 4, 2, "assistant", "regenerate", "<turn>"), (1, 6, 3, None, "delta", None),
           (2, 1, 1, "assistant", "delta", "é\\")]
    events = spark.createDataFrame(log, "conv_id long, seq long, message long, role string, kind string, text string")
    out = {r.conv_id: r for r in chat.render_chats(chat.fold_events(events.repartition(4))).collect()}
    assert chat.read_turns(out[1].formatted) == [("user", r"a</turn>\<b"), ("assistant", "<turn><says>"), ("", "")]
    learned = [chat.unescape(out[i].formatted[s.start:s.start + s.length]) for i in (1, 2) for s in out[i].loss]
    assert learned == ["<turn><says>", "é\\"]


def test_quality_limits_follow_the_source(spark, docs, empty):
    text = "é b# b# b#\nx\nx \n\nb# b# b#"
    assert quality.count_features(text.encode()) == (9, 15, 6, 4, 0, 6)
    rows = [(i, prose(i, 90), "en", "plain") for i in range(300)] + [(i, prose(i, 90).replace(" ", "# "), "en", "tags") for i in range(300, 600)]
    rows += [(600, prose(600, 90).replace(" ", "# "), "en", "plain"), (601, "a b c", "en", "plain")]
    got = {r.doc_id: r for r in quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert [i for i, r in got.items() if not r.kept and not r.base_failed] == [600] and got[600].broken == ["symbol_rate"]
    assert got[601].base_failed
    assert quality.judge_quality(docs).count() == docs.count() and quality.judge_quality(empty).count() == 0


def test_quality_limits_of_sources_mostly_without_symbols_differ(spark):
    """Made-up sources: one has tables in 40% of its texts, the other is plain; a text like such a table is odd only there."""
    table = lambda i: " ".join(w + " |" * (k % 3 == 0) for k, w in enumerate(prose(i, 120).split()))
    rows = [(i, table(i) if i % 5 < 2 else prose(i, 120), "en", "tables") for i in range(400)]
    rows += [(400 + i, table(i) if i % 50 == 0 else prose(400 + i, 120), "en", "plain") for i in range(400)]
    rows += [(900 + i, prose(900 + i, 120).replace(" ", " ### "), "en", "tables") for i in range(10)]
    kept = {r.doc_id: r.kept for r in quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert all(kept[i] for i in range(400)) and not any(kept[900 + i] for i in range(10))
    assert [i for i in range(400) if not kept[400 + i]] == list(range(0, 400, 50))


def test_much_junk_does_not_widen_quality_limits(spark):
    # made-up junk: a third of one source is full of symbols, a third of the other is one text over and over
    tagged = lambda i: prose(i, 90).replace(" ", "# ")
    rows = [(i, tagged(i) if i % 3 == 0 else prose(i, 90), "en", "mixed") for i in range(300)]
    rows += [(i, tagged(7) if i % 3 == 0 else prose(i, 90), "en", "copied") for i in range(300, 600)]
    got = quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert {r.doc_id for r in got if not r.kept} == set(range(0, 600, 3))


def test_small_sources_keep_what_is_normal_for_them(spark):
    rows = [(i, prose(i, 90), "en", "plain") for i in range(600)]
    rows += [(1000 + i, prose(i, 90).replace(" ", "# "), "en", "tags") for i in range(60)]
    rows += [(2000, prose(1, 90).replace(" ", "# "), "en", "single")]
    got = quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).where("NOT kept")
    assert [(r.doc_id, r.broken) for r in got.collect()] == [(2000, ["symbol_rate"])]


def test_toxicity_generalises_to_held_out_texts(spark, docs, empty):
    rng = random.Random(9)
    rows = []
    for i in range(300):
        words = prose(i, 60).split()
        if i % 3 == 0:  # "zqxw..." stands in for toxic words
            for _ in range(4):
                words[rng.randrange(60)] = "zqxw" + rng.choice(["a", "o", "as", "is", "en"])
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.where("doc_id < 200"), table)
    judged = table.where("doc_id >= 200").select("text", "toxic", toxicity.toxicity(model).alias("t")).collect()
    assert sum((r.t.score >= 0.5) == bool(r.toxic) for r in judged) >= 0.97 * len(judged)
    assert all(r.text[s.start:s.end].startswith("zqxw") for r in judged if r.toxic for s in r.t.spans)
    assert all(0 <= r.s <= 1 for r in docs.select(toxicity.toxicity(model)["score"].alias("s")).collect())
    assert toxicity.fit_toxicity(empty, table.limit(0)).score(np.zeros(3)) < 0.5


def test_toxicity_learns_from_long_texts(spark):
    """Made-up texts: all toxic ones are longer than a sampled text may be."""
    rng, rows = random.Random(10), []
    for i in range(200):
        toxic = i % 2
        words = prose(i, 2500 if toxic else 60).split()
        if toxic:
            for _ in range(80):
                words[rng.randrange(len(words))] = "zqxw" + rng.choice(["a", "o", "as", "is", "en"])
        rows.append((i, " ".join(words), toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(8)
    assert table.where(f"toxic = 1 AND length(text) <= {toxicity.SAMPLE_CHARS}").count() == 0
    model = toxicity.fit_toxicity(table.where("doc_id < 120"), table)
    judged = table.where("doc_id >= 120").select("toxic", (toxicity.toxicity(model)["score"] >= 0.5).alias("called")).collect()
    assert sum(r.called for r in judged if r.toxic) >= 0.9 * 40 and not any(r.called for r in judged if not r.toxic)


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(2)
    lengths, transitions = np.array([3, 0, 5, 1]), rng.normal(size=(2, 2))
    odds = rng.normal(size=9)
    steps = toxicity.Steps(lengths)
    forward, backward = toxicity.marginals(odds, steps, transitions)
    got = np.empty(9)
    got[steps.order] = 1 / (1 + np.exp(-forward - backward))
    at = 0
    for n in lengths:
        weights = np.zeros((n, 2))
        for states in np.ndindex(*(2,) * n) if n else ():
            w = np.exp(sum(odds[at + i] * s for i, s in enumerate(states)) + sum(transitions[a, b] for a, b in zip(states, states[1:])))
            for i, s in enumerate(states):
                weights[i, s] += w
        assert np.allclose(got[at:at + n], weights[:, 1] / weights.sum(axis=1))
        at += n


def test_language_model_counts_and_sums_to_one(spark, docs, empty):
    rows = [(1, "a b A b"), (2, "a c"), (3, None), (4, "b a"), (5, "a b zz"), (5, "a b zz")]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in language_model.score_texts(table, F.col("doc_id") < 5).collect()}
    counts = Counter("a b a b . a c . . b a .".split())
    n, v = sum(counts.values()), len(counts)
    assert got[1].train_tokens == n and (got[5].n_tokens, got[5].n_known) == (4, 3)
    assert got[5].base_score == pytest.approx(sum(math.log10((counts[w] + .5) / (n + .5 * (v + 1))) for w in ("a", "b", "zz", ".")))
    # chances of every one-word continuation of "a b", with the end after it, cover all but the end itself
    ends = spark.createDataFrame([(i, t) for i, t in rows[:4]] + [(10, "a"), (11, "b"), (12, "c"), (13, "unseen")], "doc_id long, text string")
    scored = {r.doc_id: r.score for r in language_model.score_texts(ends, F.col("doc_id") < 5).collect()}
    assert 0 < sum(10 ** scored[i] for i in (3, 10, 11, 12, 13)) < 1
    assert language_model.score_texts(docs, F.lit(True)).count() == docs.count()
    assert language_model.score_texts(empty, F.lit(True)).count() == 0


def test_trie_join_equals_all_pairs():
    rng = np.random.default_rng(4)
    base = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (300, 3)).astype(np.uint64)
    values = np.unique(np.concatenate([base, base ^ flips[:, 0], base ^ flips[:, 0] ^ flips[:, 1] ^ flips[:, 2]]))
    found = set()
    near_copies.trie_join(values, values, 4, 0, lambda a, b: found.update(zip(a.tolist(), b.tolist())))
    i, j = np.nonzero(np.triu(np.bitwise_count(values[:, None] ^ values[None, :]) <= 4, 1))
    assert found == set(zip(i.tolist(), j.tolist()))


@pytest.mark.parametrize("group, distance", [(1 << 18, 4), (60, 4), (60, 1), (1 << 18, 0)])
def test_linked_fingerprints_connect_what_all_pairs_do(spark, monkeypatch, group, distance):
    """Many small groups, and one in which most agree, so that it is sliced."""
    monkeypatch.setattr(near_copies, "GROUP", group)
    rng = np.random.default_rng(9)
    base = np.concatenate([rng.integers(0, 1 << 63, 400, dtype=np.uint64) * np.uint64(2), np.full(500, 0xF0F0 << 48, np.uint64)])
    values = [base]
    for flips in (2, 4, 7):
        values.append(base.copy())
        for _ in range(flips):
            values[-1] ^= np.uint64(1) << rng.integers(0, 64, len(base)).astype(np.uint64)
    values = np.unique(np.concatenate(values))
    prints = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    index = {int(v): i for i, v in enumerate(values.view(np.int64))}
    found = near_copies.linked_fingerprints(prints, distance).collect()
    got, want = near_copies.Links(len(values)), near_copies.Links(len(values))
    got.add(np.array([index[r.member] for r in found], int), np.array([index[r.center] for r in found], int))
    want.add(*np.nonzero(np.triu(np.bitwise_count(values[:, None] ^ values[None, :]) <= distance, 1)))
    everything = np.arange(len(values))
    assert np.array_equal(got.roots(everything), want.roots(everything))


def test_group_trees_connect_and_stay_narrow():
    label = np.array([0] * 5000 + [5000] + [5001] * 3)
    label = label[np.random.default_rng(1).permutation(len(label))]
    links = near_copies.Links(len(label))
    member, center = near_copies.group_trees(label)
    links.add(member, center)
    roots = links.roots(np.arange(len(label)))
    assert len(set(zip(label.tolist(), roots.tolist()))) == 3 == len(set(roots.tolist()))
    assert np.bincount(center).max() <= near_copies.FANOUT + 1
    assert not np.isin(np.flatnonzero(label == 5000), member).any()


def test_near_copies_group_and_one_stays(spark, docs, empty):
    text = prose(50, 400)
    rows = [(9, text), (4, text.upper()), (6, text + " more"), (7, prose(51, 400)), (8, None), (3, " ")]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.doc_id: r.component_id for r in near_copies.near_copies(table).collect()}
    assert got == {9: 4, 4: 4, 6: 4, 7: 7, 8: 3, 3: 3}
    assert {r.doc_id for r in near_copies.keep_one_copy(table).collect()} == {4, 7, 3}
    clashing = table.select("*", *[F.lit(i).alias(n) for i, n in enumerate(["text_hash", "_text_hash", "_doc_id", "id", "doc", "a.b"])])
    kept = near_copies.keep_one_copy(clashing)
    assert kept.columns == clashing.columns and {tuple(r[-6:]) for r in kept.collect()} == {(0, 1, 2, 3, 4, 5)}
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert near_copies.fingerprint(text.encode(), 4) % (1 << 64) == want
    assert near_copies.near_copies(docs).count() == docs.count() and near_copies.near_copies(empty).count() == 0
