"""All credentials in these tests are made up."""

import hashlib
import random
import re

from carelake.llm import credentials
from carelake.llm.automata import learn_automaton


def _hex(seed, n=40):
    return "".join(random.Random(seed).choices("0123456789abcdef", k=n))


def _base_spans(text):
    found = []
    for m in re.finditer(r"(?ai)(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)", text):
        if len(m[2]) >= 6:
            found.append((m.start(), 0, f"assign:{m.start()}:{m.end()}"))
    for m in re.finditer(r"AKIA[A-Z0-9]+", text):
        if len(m[0]) >= 20:
            found.append((m.start(), 1, f"access:{m.start()}:{m.end()}"))
    for m in re.finditer(r"[0-9a-f]+", text):
        if len(m[0]) >= 24:
            found.append((m.start(), 2, f"hex:{m.start()}:{m.end()}"))
    return [s for *_, s in sorted(found)]


def test_certain_spans_and_learned_ones(spark):
    texts = [f'é word{i} token = "{_hex(i)}" end' for i in range(40)]
    texts += ["password=ab; password: token: abcdef", "AKIA" + "Q7" * 8 + " AKIASHORT", None, "", "plain words only",
              f"prefix {_hex(99, 20)}{_hex(98, 19).upper()}7 suffix", "x" * 50_000, f"API_KEY='{_hex(5)}' ſecret=abcdefgh",
              "a1" * 9 + "g" * 30 + "/" + "Zz9" * 9]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'c' as spans")
    for row in credentials.find_credentials(docs).collect():
        spans = [f"{s.kind}:{s.start}:{s.end}" for s in row.spans]
        assert [s for s in spans if not s.startswith("alike")] == _base_spans(texts[row.doc_id] or "")
    text = spark.range(1).select(credentials.span_text(credentials.F.expr(
        "array(named_struct('kind','hex','start',1,'end',30))"))).first()[0]
    assert text == "hex:1:30" and hashlib.sha256(b"").hexdigest()[:4] == "e3b0"


def test_learned_format_prefers_its_own_kind():
    keys = ["".join(random.Random(i).choices("ABCDEFGHIJKLMNOP234567", k=20)) for i in range(200)]
    known = credentials.learn_format(keys)
    fresh = ["".join(random.Random(1000 + i).choices("ABCDEFGHIJKLMNOP234567", k=20)) for i in range(100)]
    assert sum(map(known.fits, fresh)) > 70
    assert not any(map(known.fits, ["some-ordinary-words-2024", "version_1_of_the_file", "a" * 30]))


def test_short_bare_passwords_of_a_learned_format(spark, sf_dir):
    # Made-up passwords of 12 characters, put into the corpus's own paragraphs.
    letters = "abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789"
    made = ["".join(random.Random(i).choices(letters, k=12)) for i in range(500)]
    prose = [re.sub(r"(?i)password|passwd|secret|token|api_?key|AKIA|[0-9a-f]{24,}", "", r.text) for r in spark.read.parquet(
        f"{sf_dir}/documents.parquet").where("text is not null").orderBy("doc_id").limit(600).collect()]
    texts = [f"{t} password: {made[i]} end" if i < 300 else f"{t} use {made[i]} here" if i < 500 else t
             for i, t in enumerate(prose)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: {texts[r.doc_id][s.start:s.end] for s in r.spans if s.kind == "alike"}
             for r in credentials.find_credentials(docs).collect()}
    assert sum(made[i] in found[i] for i in range(300, 500)) >= 180
    assert sum(len(found[i] - {made[i] if i < 500 else ""}) for i in found) <= 3


def test_merging_generalises():
    automaton = learn_automaton(["ab" * n for n in range(1, 9)] * 20)
    assert len(automaton.visits) < 17
    assert automaton.likelihood("ab" * 12) > automaton.likelihood("ba" * 12)


def test_nothing_to_learn(spark):
    docs = spark.createDataFrame([(1, "abc123def456ghi789"), (1, None), (None, "x")], "doc_id long, text string")
    assert [r.spans for r in credentials.find_credentials(docs).collect()] == [[], [], []]
    assert credentials.find_credentials(docs.limit(0)).count() == 0
