"""Quality rules and fill-in-middle against plain Python, on rows made up for the tests."""

import hashlib
import random
import re
from collections import Counter

import pytest

from marketlens.llm import fill_in_middle, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark):
    """Texts of blanks, symbols, letters and marks, with clashing columns, repeated and missing ones."""
    rng = random.Random(11)
    pieces = ["a", "Bc", "é", "日本", "the", "#", "<P>", "<M", ">", "<", "S>", " ", "  ", "\n", "\t", "\r\n", "...", "- x", "\x0b", "\U0001f600"]
    rows = [(i, "".join(rng.choice(pieces) for _ in range(rng.randint(0, 60)))) for i in range(300)]
    rows += [(300, None), (301, ""), (302, "<S>"), (303, "same line again\n" * 30), (304, "of the river " * 40_000), rows[5], rows[5], (None, "a text without id"), (None, None)]
    return spark.createDataFrame([(*r, 7, "x") for r in rows], "doc_id long, text string, n int, quality string")


def expected_measures(text):
    words = WORD.findall(text)
    phrases = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    count = Counter(phrases)
    repeated = {i + k for i, p in enumerate(phrases) if count[p] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measures_equal_plain_counts(docs):
    rows = quality.judge_quality(docs).collect()
    assert len(rows) == docs.count()
    for row in rows:
        m = row.quality.measures
        n_words, *_, repeated = expected = expected_measures(row.text or "")
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == expected
        assert row.quality.base_failed == (n_words < 50 or repeated > 0.5 * n_words)
        assert row.n == 7
    assert quality.judge_quality(docs.limit(0)).count() == 0


def test_each_rule_rejects_what_it_names(spark):
    rng = random.Random(12)
    plain = lambda n=80: " ".join(rng.choice(["river", "stone", "of", "the", "walked", "and", "evening"]) + rng.choice("abcdefghij") * (i % 3) for i in range(n))
    made = {"": plain(), "word length": " ".join(w * 9 for w in plain().split()) + " the of and", "symbols": re.sub("(river|stone|walked)", r"#\1", plain()),
            "capitals": plain().upper(), "stop words": re.sub(r"\b(of|the|and|a)\b", "xy", plain()),
            "repeated lines": f"{plain()}\n" + "up\ndown\n" * 4, "list items": "\n".join(f"- {plain(9)}" for _ in range(12)),
            "cut-off lines": "\n".join(f"{plain(9)}..." for _ in range(12))}
    got = {r.doc_id: (r.quality.base_failed, r.quality.failed, r.quality.kept) for r in
           quality.judge_quality(spark.createDataFrame(list(made.items()), "doc_id string, text string")).collect()}
    assert got == {name: (False, [name] if name else [], not name) for name in made}
    assert quality.judge_quality(spark.createDataFrame([("x", made["symbols"])], "doc_id string, text string"), rules=()).first().quality.kept


def expected_output(doc_id, text):
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k:k + 8], 16) for k in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return len(tokens), "plain", None, None, text
    low, high = sorted((h1 % (len(tokens) + 1), h2 % (len(tokens) + 1)))
    prefix, middle, suffix = ("".join(t) for t in (tokens[:low], tokens[low:high], tokens[high:]))
    if h4 % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_rearranged_and_restored(docs):
    rows = fill_in_middle.restore_texts(fill_in_middle.fill_in_middle(docs)).collect()
    order = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert (sorted(((r.doc_id, r.restored, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in rows), key=order)
            == sorted(((r.doc_id, r.text or "", *expected_output(r.doc_id, r.text or "")) for r in docs.collect()), key=order))
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert fill_in_middle.restore_texts(fill_in_middle.fill_in_middle(docs.limit(0))).count() == 0
