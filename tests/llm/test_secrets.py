"""Secrets against Python's regular expressions. All credentials here are made up for the test."""

import re
from hashlib import sha256

from croplog.llm.secrets import document_secrets, find_secrets
from tests.llm.conftest import make_docs

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.I | re.A)


def base_spans(text):
    text = text or ""
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return ",".join(f"{kind}:{begin}:{end}" for begin, _, kind, end in sorted(found))


def test_all_documents(spark, sf01):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect()}
    rows = document_secrets(spark, sf01).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = base_spans(texts[r.doc_id])
        assert r.base_sha256 == sha256(want.encode()).hexdigest()
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(want.count(kind) for kind in ("assign", "access", "hex"))
    assert sum(r.n_assign for r in rows) and sum(r.n_hex for r in rows)


def test_odd_texts(spark, rng):
    parts = ["token", "secret=", " : ", "=", "'", '"', "API_key", "apikey=", "abc12345", "AKIA", "AKIAABCDEFGH12345", "é😀",
             "0123456789abcdef" * 2, "\n", " ", "password = hunter2hunter2", "x" * 50_000]
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.randrange(12)))) for i in range(300)] + [(300, None)]
    docs = make_docs(spark, rows)
    got = {r.id: r.secrets for r in find_secrets(docs, repository_col="size", owner_col="kept").collect()}
    for i, text in rows:
        assert ",".join(f"{('assign', 'access', 'hex')[s.number]}:{s.begin}:{s.end}"
                        for s in got[i] if s.number < 3) == base_spans(text), text


def test_only_keys_of_one_owner_are_added(spark):
    copied, own = "Abcdefghijklmnop1234567890Example", "Zyxwvutsrqponmlk0987654321Private"
    rows = [(i, f"see {copied} and {own if i == 3 else ''}", f"repo{i}", f"owner{i}") for i in range(5)]
    docs = spark.createDataFrame([*rows, (9, f"token = {copied}", None, None)], "doc_id long, text string, source string, who string")
    got = {r.id: r.secrets for r in find_secrets(docs, owner_col="who").collect()}
    assert [(s.number, s.owners, s.live) for s in got[3]] == [(3, 1, True)]
    assert got[0] == [] and [(s.number, s.repositories, s.live) for s in got[9]] == [(0, 6, False)]
    assert find_secrets(docs.limit(0)).collect() == []


def test_very_many_secrets_in_one_text(spark):
    text = " ".join(f"token = value{i:06d}" for i in range(40_000))
    (found,) = find_secrets(make_docs(spark, [(1, text)]), repository_col="size", owner_col="kept").collect()
    assert ",".join(f"assign:{s.begin}:{s.end}" for s in found.secrets) == base_spans(text)
