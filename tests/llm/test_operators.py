"""Training-data operators against brute force, on small rows made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from marketlens.llm import (components, decontamination, line_dedup, near_duplicates, packing, repeated_spans, sharding, toxicity,
                            vector_duplicates, warc)
from marketlens.llm.suffix_sort import suffix_array

DOCS = "doc_id long, text string, size int, shard string"


def made_up(rng, words):
    return " ".join("".join(rng.choice("abcdefgé") for _ in range(rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Prose with copies, near copies, NULL and empty texts, a repeated row and clashing column names."""
    rng = random.Random(1)
    rows = [(i, made_up(rng, rng.randint(1, 120))) for i in range(30)]
    long = made_up(rng, 200)
    words = long.split()
    words[50] = "changed"
    rows += [(30, long), (31, long), (32, " ".join(words)), (33, None), (34, ""), (35, "ab" * 200), (None, rows[3][1]), rows[4], rows[4]]
    return spark.createDataFrame([(*r, 1, "x") for r in rows], DOCS)


def test_suffix_array_of_random_strings():
    rng = random.Random(2)
    for _ in range(1500):
        text = [rng.randint(1, rng.choice([1, 2, 5])) for _ in range(rng.randint(0, 25))] + [0]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_repeated_passages_to_the_byte(spark, docs):
    own = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    got = {r.doc_id: bytes(r.kept) for r in repeated_spans.remove_repeats(own).collect()}
    seen = set()
    for row in own.orderBy("doc_id").collect():
        data = (row.text or "").encode()
        gone = set()
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone.update(range(i, i + 100))
            seen.add(data[i:i + 100])
        assert got[row.doc_id] == bytes(b for i, b in enumerate(data) if i not in gone)
    assert repeated_spans.remove_repeats(docs).count() == docs.count()
    assert repeated_spans.remove_repeats(docs.limit(0)).count() == 0


def test_repeated_rows_are_no_copies_of_each_other(spark):
    rng = random.Random(7)
    text, other, free = (made_up(rng, 60) for _ in range(3))
    rows = [(1, text), (1, text), (2, f"{text}{other}"), (2, f"{text}{other}"), (None, free), (None, free)]
    got = repeated_spans.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert (sorted((r.doc_id or 0, bytes(r.kept).decode()) for r in got)
            == [(0, free)] * 2 + [(1, text)] * 2 + [(2, other)] * 2)


def passages_seen_before(pieces, length):
    """Bytes (piece, place) covered by strings that start earlier, found one by one."""
    seen, gone = set(), set()
    for number, piece in enumerate(pieces):
        for i in range(len(piece) - length + 1):
            if piece[i:i + length] in seen:
                gone.update((number, k) for k in range(i, i + length))
            seen.add(piece[i:i + length])
    return gone


def test_runs_and_repeats_within_a_group_of_pieces():
    rng = random.Random(12)
    for _ in range(300):
        piece = lambda: b"".join(rng.choice([b"ab" * 30, b" " * 70, b"xyz" * 20, bytes(rng.choices(b"abc", k=9))]) for _ in range(rng.randint(1, 5)))
        pieces = [piece() for _ in range(rng.randint(1, 4))]
        got = {(n, k) for n, start, end in repeated_spans.repeated_passages(pieces, 6) for k in range(start, end)}
        assert got == passages_seen_before(pieces, 6)


def test_long_runs_and_rows_without_an_id(spark):
    """Five megabytes of blanks in one text; a passage shared with a row that has no id stays in that row."""
    rng = random.Random(13)
    shared, start, end = (made_up(rng, 60) for _ in range(3))
    table = spark.createDataFrame([(1, start + " " * 5_000_000 + end), (2, f"{end} {shared}"), (None, shared)], "doc_id long, text string")
    got = {r.doc_id: bytes(r.kept).decode() for r in repeated_spans.remove_repeats(table).collect()}
    assert got[None] == shared and got[2].strip() == "" and len(got[1]) < len(start + end) + 102


def test_one_shuffle_of_the_texts_serves_both_joins(spark, docs):
    key = "spark.sql.autoBroadcastJoinThreshold"
    held = spark.conf.get(key)
    spark.conf.set(key, "-1")  # as for texts too large to broadcast
    try:
        left = repeated_spans.remove_repeats(docs)
        assert len(left.collect()) == docs.count()
        plan = left._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.set(key, held)
    assert re.search(r"ReusedExchange \[[^]]*\btext#", plan)


def test_shards_are_contiguous_and_even(docs):
    rows = sharding.shard_by_bytes(docs, 4).collect()
    assert len(rows) == docs.count()
    sizes = [sum(r["size"] for r in rows if r.shard == s) for s in range(4)]
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in rows)
    for s in range(4):
        own = sorted((r for r in rows if r.shard == s), key=lambda r: r.slot)
        assert [r.slot for r in own] == list(range(len(own)))
        ids = [-1 if r.doc_id is None else r.doc_id for r in own]
        assert ids == sorted(ids)
    assert sharding.shard_by_bytes(docs.limit(0), 4).count() == 0


def test_packing_places_every_byte_once(docs):
    packed = packing.pack(docs, capacities=(64, 256)).collect()
    assert sum(r.length for r in packed) == sum(len((r.text or "").encode()) + 1 for r in docs.collect())
    for sequence in {r.sequence_id for r in packed}:
        own = sorted((r.position, r.length, r.capacity) for r in packed if r.sequence_id == sequence)
        assert all(a[0] + a[1] == b[0] for a, b in zip(own, own[1:])) and own[0][0] == 0
        used = own[-1][0] + own[-1][1]
        assert own[0][2] == (64 if used <= 64 else 256)
    assert packing.pack(docs.limit(0)).count() == 0


def test_several_sequence_lengths_cost_less_than_one():
    rng = random.Random(10)
    lengths = sorted((min(16_384, int(rng.lognormvariate(7.5, 1))) for _ in range(5000)), reverse=True)
    cost = lambda capacities: sum(map(packing.sequence_cost, packing.best_fit(lengths, capacities)[2]))
    held = packing.best_fit(lengths, packing.CAPACITIES)[2]
    assert set(held) == set(packing.CAPACITIES)
    assert cost(packing.CAPACITIES) < min(cost(own) for own in [(16_384,), (2048, 16_384), (4096, 16_384), (8192, 16_384)])


def test_near_duplicate_classes(docs):
    rows = near_duplicates.near_duplicates(docs).collect()
    classes = {r.doc_id: r.class_id for r in rows}
    assert classes[31] == classes[32] == classes[30] == 30
    assert classes[33] == classes[34] == 33 and classes[None] == 3
    assert all(classes[i] == i for i in range(30))
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_near_copies_within_a_family_of_similar_texts(spark):
    """All texts share a template and are 0.78 alike; only two of them are nearer."""
    rng = random.Random(8)
    template = made_up(rng, 238)
    own = [made_up(rng, 33).split() for _ in range(150)]
    own[81][:6] = own[60][:6]
    table = spark.createDataFrame([(i, f"{template} {' '.join(words)}") for i, words in enumerate(own)], "doc_id long, text string")
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(table).collect()}
    assert classes == {i: 60 if i == 81 else i for i in range(150)}


@pytest.mark.parametrize("one_task_links", [0, 1000])
def test_components_of_random_links(spark, one_task_links):
    rng = random.Random(16)
    links = [(rng.randint(-40, 40), rng.randint(-40, 40)) for _ in range(45)] + [(100 + i, 101 + i) for i in range(30)]
    low = {x: x for link in links for x in link if link[0] != link[1]}
    for _ in links:
        for a, b in links:
            if a != b:
                low[a] = low[b] = min(low[a], low[b])
    table = spark.createDataFrame(links, "a long, b long")
    got = components.components(table, one_task_links).collect()
    assert {r.node: r.component for r in got} == low and len(got) == len(low)
    assert components.components(table.limit(0), one_task_links).count() == 0


def test_one_row_of_each_near_duplicate_class_is_left(spark):
    rng = random.Random(9)
    text, free, single = (made_up(rng, 100) for _ in range(3))
    rows = [(1, text), (1, text), (1, f"{text} end"), (2, text), (None, free), (None, free), (None, f"{free} end"), (3, single), (4, None), (4, "")]
    left = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(r.doc_id or 0 for r in left) == [0, 1, 3, 4]


@pytest.mark.parametrize("name, stage", [s for s in corpus_pipeline.STAGES if s[0] != "packing"])
def test_pipeline_stages_keep_all_columns(spark, tmp_path, name, stage):
    """Clean rows pass each stage with columns whose names the operators use themselves."""
    rng = random.Random(15)
    texts = [made_up(rng, 60) for _ in range(12)] + [None, ""]
    extras = ["content", "n_removed", "n_lines", "toxic", "severity_grade", "expected_severity", "quality", "row_key"]
    table = spark.createDataFrame([(i, t, 3, *[f"{c}{i}" for c in extras]) for i, t in enumerate(texts)],
                                  f"doc_id long, text string, n_chars long, {', '.join(f'{c} string' for c in extras)}")
    spark.createDataFrame([(0, 0, 1)], "doc_id long, toxic int, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(0, made_up(rng, 40))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = stage(spark, table, str(tmp_path))
    assert left.columns == table.columns
    # The two texts without words are copies of each other.
    assert sorted(left.collect()) == sorted(table.where("doc_id <> 13" if name.startswith("near") else "true").collect())
    assert stage(spark, table.limit(0), str(tmp_path)).count() == 0


def test_probability_jaccard_of_sets_is_jaccard():
    a, b = (np.arange(0, 8, dtype=np.uint64), np.ones(8)), (np.arange(4, 12, dtype=np.uint64), np.ones(8))
    assert near_duplicates.probability_jaccard(a, b) == pytest.approx(4 / 12)


def test_edit_distance_of_random_strings():
    rng = random.Random(3)

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            before, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
        return row[-1]

    for _ in range(3000):
        a, b = ("".join(rng.choice("ab") for _ in range(rng.randint(0, 9))) for _ in range(2))
        assert line_dedup.within_edits(a, b, 2) == (distance(a, b) <= 2)


def expected_lines(rows):
    """What stays of (id, text) rows: every line is compared with every different earlier one."""
    first = {}
    for doc, text in rows:
        for i, line in enumerate((text or "").split("\n")):
            if line.strip():
                first.setdefault(line, (doc, i))
    order = [x for x in first if len(x) >= 20]
    alike = {y: next((x for x in order[:n] if line_dedup.within_edits(x, y, 2)), None) for n, y in enumerate(order)}
    goes = {y for y, x in alike.items() if x is not None and alike[x] is None}
    return {doc: text and "\n".join(x for i, x in enumerate(text.split("\n")) if not x.strip() or (first[x] == (doc, i) and x not in goes))
            for doc, text in rows}


def test_lines_equal_comparing_all_pairs(spark):
    """Families of similar lines, a chain of small changes, short and blank lines, and lines in nearly every text."""
    rng = random.Random(14)
    families = [f"{made_up(rng, 6)} number" for _ in range(8)]
    pool = [f"{rng.choice(families)} {rng.randint(100, 140)}" for _ in range(250)] + [made_up(rng, rng.randint(1, 8)) for _ in range(60)]
    chain = ["".join("b" if i < k else "a" for i in range(40)) for k in range(12)]
    rows = [(i, "\n".join(["Share this page", *rng.choices(pool + chain, k=rng.randint(0, 12)), "", " "])) for i in range(60)]
    rows += [(60, None), (61, ""), (62, "a very long text of one line " * 20_000)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n_removed string")
    got = {r.doc_id: r.text for r in line_dedup.deduplicate_lines(table).collect()}
    assert got == expected_lines(rows)
    assert line_dedup.deduplicate_lines(table.limit(0)).count() == 0


def test_what_goes_has_a_line_like_it_that_stays(spark):
    rows = [(i, f"Order number {10_000 + 37 * i} was shipped on time") for i in range(60)] + [(99, "the last line of all"), (99, "the last line of all"), (None, "the last line of all!")]
    left = [r.text for r in line_dedup.deduplicate_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect() if r.text]
    assert all(any(line_dedup.within_edits(x, text, 2) for x in left) for _, text in rows)
    assert left.count("the last line of all") == 0 and left.count("the last line of all!") == 1


def test_benchmark_windows(spark):
    rng = random.Random(4)
    item, short = made_up(rng, 30), "only three words"
    inside = " ".join(item.split()[5:20])
    docs = spark.createDataFrame([(1, f"{made_up(rng, 9)} {inside.upper()}, end"), (2, " ".join(item.split()[:12])),
                                  (3, "Only, three words!"), (4, None)], "doc_id long, text string")
    tests = spark.createDataFrame([(7, item), (8, short), (9, None)], "item_id long, text string")
    for block in (1 << 20, 60):
        got = {r.doc_id: (r.n_hit, sorted(m.item_id for m in r.matches), r.contaminated)
               for r in decontamination.benchmark_matches(docs, tests, block_bytes=block).collect()}
        # Upper-case letters beyond A-Z stay as they are, so a passage may match in parts.
        assert got[2] == (0, [], False) and got[3] == (3, ["8"], True) and got[4] == (0, [], False)
    assert decontamination.drop_contaminated(docs, tests).where("doc_id = 3").count() == 0


def test_archives_read_back(spark, scratch):
    pages = spark.createDataFrame([(i, f"http://made.test/{i} ü", f"<p>{i % 7} page</p>" * 40) for i in range(60)]
                                  + [(60, None, None), (61, "u", "")], "page_id long, url string, html string")
    files = warc.write_archives(pages, scratch)
    got = {r.page_id: r for r in warc.read_archives(spark, files, scratch).collect()}
    for row in pages.collect():
        data = (row.html or "").encode()
        first = row.page_id % 7 if row.page_id < 60 else 60
        back = got[row.page_id]
        assert back.url == row.url and back.payload_bytes == len(data)
        assert (back.record_type, back.refers_to) == (("response", None) if first == row.page_id else ("revisit", first))
        assert back.payload is None or hashlib.sha1(back.payload).digest() == hashlib.sha1(data).digest()


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((150, 16))
    vectors = np.concatenate([base, base[:60] + 0.2 * rng.standard_normal((60, 16))])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0, None])]
    got = {r.vec_id: r.n_links for r in vector_duplicates.vector_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    assert got == {i: n for i, n in enumerate(links.tolist())} | {i: 0 for i in range(900, 904)}


def test_severity_on_held_out_texts(spark):
    rng = random.Random(6)
    rows = []
    for i in range(600):
        toxic = i % 4 == 0
        text = made_up(rng, 40) + (" " + " ".join(rng.choice(["zzrude", "zzvile", "zzmean"]) for _ in range(rng.randint(2, 9))) if toxic else "")
        rows.append((i, text, int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    docs = table.select("doc_id", "text")
    model = toxicity.fit_severity(docs, table.where("doc_id < 400").select("doc_id", "toxic"))
    got = {r.doc_id: r.toxic for r in toxicity.severity(docs, model).collect()}
    assert sum(got[i] == bool(t) for i, _, t in rows[400:]) >= 198
    untrained = toxicity.fit_severity(docs, table.limit(0).select("doc_id", "toxic"))
    assert toxicity.severity(docs, untrained).where("toxic").count() == 0
