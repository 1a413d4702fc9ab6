"""The corpus jobs over a small folder of tables made here, against plain Python versions of what they return."""

import hashlib
import random
import re
import zlib

import pytest

from squall.llm import jobs

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up documents of two languages, some good, some junk, with invented credentials and passages of a benchmark."""
    rng, root = random.Random(11), str(tmp_path_factory.mktemp("corpus"))
    english, german = "the river runs past old stone houses and people walk there every day".split(), "der Fluss zieht an alten Häusern vorbei und Leute gehen dort jeden Tag".split()
    items = [(f"i{k}", " ".join(f"exam{k}x{n}" for n in range(size))) for k, size in enumerate((14, 10, 4, 25))]
    docs, labels = [], []
    for i in range(240):
        kind, lang = i % 3, "en" if i % 2 else "de"
        vocabulary = english if lang == "en" else german
        lines = [" ".join(rng.choices(vocabulary, k=12)) + "." if kind else "$$$ BUY >>> 1234 <<< !!! click" for _ in range(8)]
        if i % 7 == 0:
            lines.append(rng.choice(['password = "Xy12abC9Qz"', "AKIA" + "Q7" * 9, "id " + "0a9f" * 7, "api-key: short", "Token=abc_def.ghi", "secret: ab"]))
        if i % 5 == 0:
            passage = items[rng.randrange(4)][1].split()
            cut = rng.randrange(len(passage))
            lines.append(" ".join(passage[cut:] if i % 2 else passage).upper())
        docs.append((i, "\n".join(lines), lang, "s", None))
        labels.append((i, int(kind > 0), 0))
    docs += [(900, None, None, "s", None), (901, "", None, "s", None), (902, "12 34", None, "s", None)]
    for name, rows, schema in (("documents", docs, "doc_id long, text string, lang string, source string, n_chars int"),
                               ("labels", labels, "doc_id long, quality int, toxic int"), ("benchmark", items, "item_id string, text string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root, {d[0]: d[1] for d in docs}, dict(items), {r[0]: r[1] for r in labels}, {d[0]: d[2] for d in docs}


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


def test_secrets_of_the_three_patterns(spark, tables):
    found = jobs.secrets(spark, tables[0]).collect()
    assert len(found) == len(tables[1])
    for r in found:
        text = tables[1][r.doc_id] or ""
        spans = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
        spans += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        base = [s for *_, s in sorted(spans)]
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s.startswith(k) for s in base) for k in ("assign", "access", "hex"))
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert [s for s in r.spans.split(",") if s and not s.startswith("literal")] == base


def test_passages_of_the_benchmark(spark, tables):
    for r in jobs.benchmark_contamination(spark, tables[0]).collect():
        own, hit, found = words(tables[1][r.doc_id]), set(), set()
        for item, text in tables[2].items():
            item_words = words(text)
            size = min(10, len(item_words))
            windows = {tuple(item_words[i:i + size]) for i in range(len(item_words) - size + 1)}
            for at in range(len(own) - size + 1):
                if tuple(own[at:at + size]) in windows:
                    hit |= set(range(at, at + size))
                    found.add(item)
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (len(own), len(hit), len(found), bool(hit))
        assert r.items_sha256 == hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()


def test_quality_of_documents_that_were_left_out(spark, tables):
    found = jobs.quality_scores(spark, tables[0]).collect()
    assert all(r.held_out == (fold(r.doc_id, 3) == 1) and r.predicted == int(r.score >= 0.5) and 0 <= r.score <= 1 for r in found)
    judged = [r.predicted == tables[3][r.doc_id] for r in found if r.held_out and r.doc_id in tables[3]]
    assert len(judged) > 50 and sum(judged) / len(judged) > 0.95


def test_languages_of_documents_that_were_left_out(spark, tables):
    found = {r.doc_id: r for r in jobs.languages(spark, tables[0]).collect()}
    assert all(r.held_out == (fold(i, 4) == 2) and 0 <= r.score <= 1 for i, r in found.items())
    assert {found[i].lang_pred for i in (900, 901, 902)} == {"und"}
    judged = [r.lang_pred == tables[4][i] for i, r in found.items() if r.held_out and i < 900 and i % 3]
    assert len(judged) > 30 and sum(judged) / len(judged) > 0.95
