"""Licence templates against plain searches for their wording."""

import random
import re

from ridelens.llm import jobs
from ridelens.llm.licenses import TEMPLATES, TokenAutomaton, license_places, license_words

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def matched(markup, text):
    automaton = TokenAutomaton([("name", "x", markup)])
    return [(a, b) for a, b, _ in automaton.matches(license_words(text.encode()))]


def test_markup():
    assert matched("use [it] {1-3} freely", "you may USE it as you like freely") == [(2, 8)]
    assert matched("use [it] {1-3} freely", "use this freely, use freely, use a b c d freely") == [(0, 5)]
    assert matched("a [b [c] d] e", "a e / a b d e / a b c d e / a b e / a c e") == [(0, 2), (2, 6), (6, 11)]
    assert matched("a b {0-2}", "a b c d e") == [(0, 4)]


def expanded(markup, rng):
    """One text that a template accepts."""
    while "[" in markup:
        markup = re.sub(r"\[([^\[\]]*)\]", lambda m: rng.choice(["", m[1]]), markup)
    return re.sub(r"\{(\d+)-(\d+)\}", lambda m: " ".join(["thing"] * rng.randint(int(m[1]), int(m[2]))), markup)


def test_every_template_accepts_its_own_texts_and_no_others():
    rng = random.Random(4)
    automaton = TokenAutomaton(TEMPLATES)
    for number, (_, _, markup) in enumerate(TEMPLATES):
        for _ in range(20):
            words = license_words(("see here: " + expanded(markup, rng) + ". The end").encode())
            assert number in {n for start, _, n in automaton.matches(words) if start == 2}
        mandatory = re.sub(r"\[[^\]]*\]", "", markup).split()[1].strip(",.;:()/").split("-")[0]
        changed = expanded(markup, rng).replace(mandatory, "something else", 1)
        assert number not in {n for start, _, n in automaton.matches(license_words(changed.encode())) if start == 0}


def test_job_equals_a_plain_search(spark, tmp_path):
    rng = random.Random(7)
    parts = ["MIT", "License", "license", "Apache", "general", "Public", "GENERAL", "é", "x-1", "\n", "--", "...", "Version 2.0", "all rights reserved"]
    rows = [(i, " ".join(rng.choice(parts) for _ in range(rng.randint(0, 60)))) for i in range(300)]
    rows += [(900, None), (901, ""), (902, "MIT license " * 30_000), (903, "MITé license"), (904, "mit\u00a0license"), (905, "x"), (905, "x")]
    spark.createDataFrame([(*r, "a", 0) for r in rows], "doc_id long, text string, label string, n_words int").write.parquet(str(tmp_path / "documents.parquet"))
    got = jobs.scan_licenses(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    texts = dict(rows)
    for r in got:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
        assert (r.n_words, r.n_base) == (len(words), len(found))
        assert (r.first_word, r.last_word) == ((min(found)[0], max(found)[0]) if found else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in found}))
        assert {label for _, label in found} <= set(r.labels.split(",")) and 0 <= r.score <= 1
        assert bool(r.labels) == (r.score > 0)
    assert spark.createDataFrame([], "text string").select(license_places()).count() == 0
