"""Corpus operators against plain versions on small rows; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from perkflow.llm import (components, decontamination, exact_dedup, language_id, line_dedup, passage_dedup, queries,
                          simhash_dedup, source_mixing, suffix_dedup, token_counts, warc_archive)
from perkflow.llm.suffix_array import suffix_array
from perkflow.session import run_folder
from tests.llm import plain

WORDS = ["The", "of", "and", "river", "stone", "élan", "Ölung", "wind", "a", "light", "seven", "quiet", "harbour", "ÉTÉ", "x7"]
# Columns whose names the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, bucket int, recipe string, spans int, key string, size int"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    rng = random.Random(3)
    passage, line = sentence(rng, 60), "  A shared line of some length \t"
    out = [(0, None), (1, ""), (2, " \n\t "), (3, "one"), (4, "é" * 300), (5, "ab" * 400), (6, "ab" * 400), (7, "word " * 300)]
    for i in range(8, 60):
        text = sentence(rng, rng.randrange(5, 120))
        if i % 5 == 0:
            text += "\n" + passage + "\n" + sentence(rng, 9)
        if i % 4 == 0:
            text = f"{line.upper() if i % 8 else line}\n{text}\n{line}"
        out.append((i, text))
    out += [(100 + i, (t or "").replace(" ", " \x0b\n")) for i, t in out[10:25]]
    out += [(200 + i, t) for i, t in out[20:40]]
    out.append((300, sentence(rng, 30_000)))
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(d, t, None if d % 7 == 0 else "en", None if d % 5 == 0 else f"s{d % 4}", 1, "r", 2, "k", 3) for d, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def tuples(rows) -> set[tuple]:
    return {tuple(r) for r in rows.collect()}


def test_exact_duplicates(docs, texts):
    assert tuples(exact_dedup.exact_duplicates(docs).drop("text_hash")) == plain.exact_duplicates(texts)
    assert exact_dedup.keep_first_copies(docs).count() == sum(kept for *_, kept, _ in plain.exact_duplicates(texts))


def test_decontamination(spark, docs, texts):
    items = [(1, texts[12][1]), (2, "river STONE"), (3, ""), (4, None), (None, "wind a light"), (1, texts[12][1])]
    bench = spark.createDataFrame(items, "item_id long, text string")
    for limit in (500_000, 0):  # with and without a broadcast
        hits = decontamination.benchmark_hits(docs, bench, max_broadcast_windows=limit)
        got = hits.select("doc_id", "n_words", "n_hit", F.array_join("items", ",").alias("items"), decontamination.contaminated())
        want = {r[:3] + r[5:] for r in plain.contamination(texts, items)}
        assert {(r[0], r[1], r[2], r[4]) for r in got.collect()} == want
    clean = decontamination.cut_hit_spans(docs, bench)
    assert clean.columns == docs.columns
    assert "river stone" not in clean.where("doc_id = 300").first()["text"].lower()


def test_short_items_at_the_end_of_documents(spark):
    docs = [(1, "x y z " * 8 + "red river stone"), (2, "red river stone"), (3, "river stone"), (4, "a stone red")]
    items = [(1, "Red river stone"), (2, " ".join(f"w{i}" for i in range(20))), (3, "stone")]
    hits = decontamination.benchmark_hits(spark.createDataFrame(docs, "doc_id long, text string"),
                                          spark.createDataFrame(items, "item_id long, text string"))
    got = {(r.doc_id, r.n_words, r.n_hit, len(r["items"])) for r in hits.collect()}
    assert got == {r[:4] for r in plain.contamination(docs, items)} == {(1, 27, 3, 2), (2, 3, 3, 2), (3, 2, 1, 1), (4, 3, 1, 1)}


def test_shared_lines(docs, texts):
    kept = line_dedup.drop_repeated_lines(docs.withColumn("n", line_dedup.line_count(F.col("text"))))
    got = tuples(kept.select("doc_id", "n", "n_dropped_lines", F.sha2(F.coalesce("text", F.lit("")), 256)))
    assert got == plain.kept_lines(texts)


def test_repeated_passages(docs, texts):
    kept = passage_dedup.drop_repeated_passages(docs, buckets=5)
    assert tuples(kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256))) == plain.kept_words(texts)


def test_repeated_strings(docs, texts):
    cut = suffix_dedup.cut_repeated_strings(docs, buckets=3)
    got = tuples(cut.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)), "n_removed", "n_spans", F.sha2("kept", 256)))
    assert got == plain.kept_bytes(texts)


def test_a_line_in_many_surroundings_is_spread_over_buckets(spark):
    rng = random.Random(8)
    line = " ".join(f"consider{i}able" for i in range(12))  # shorter than a window of either operator

    def noise(n: int) -> str:
        return " ".join(f"{rng.getrandbits(24):x}" for _ in range(n))

    around = [(noise(30), noise(30)) for _ in range(360)]
    around += [(noise(30) + before[-90:], after[:90] + noise(30)) for before, after in around[::9]]
    texts = [(i, f"{before} {line} {after}") for i, (before, after) in enumerate(around)] + [(500, "same " * 300 + line), (501, "same " * 300)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(6)
    kept = passage_dedup.drop_repeated_passages(docs, most=50)
    assert tuples(kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256))) == plain.kept_words(texts)
    cut = suffix_dedup.cut_repeated_strings(docs, most=50)
    assert tuples(cut.select("doc_id", F.octet_length("text"), "n_removed", "n_spans", F.sha2("kept", 256))) == plain.kept_bytes(texts)
    for operator in (passage_dedup, suffix_dedup):
        sizes = [r["size"] for r in operator.packed_windows(docs, buckets=100, most=50).groupBy("bucket")
                 .agg(F.sum(F.length("packed")).alias("size")).collect()]
        assert max(sizes) < sum(sizes) / 40


def test_suffix_array_is_sorted():
    rng = random.Random(5)
    for _ in range(500):
        s = [rng.randrange(rng.choice([1, 2, 9])) for _ in range(rng.randrange(30))]
        assert suffix_array(s) == sorted(range(len(s)), key=lambda i: s[i:])


def test_near_duplicates(docs, texts):
    groups = simhash_dedup.near_duplicates(docs).withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
    assert tuples(groups.select("doc_id", "fingerprint", "component_id")) == plain.near_duplicates(texts)


def test_filters_judge_each_text_of_a_shared_or_missing_id(spark):
    rows = [(1, "same text here"), (7, "same text here"), (7, "something wholly different"), (None, "same text here"),
            (None, "a lonely text without an id"), (9, "written twice"), (9, "written twice"), (9, "written  twice")]
    table = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], "doc_id long, text string, kept string, _copies int")
    want = [(None, "a lonely text without an id"), (1, "same text here"), (7, "something wholly different")]
    for keep in (exact_dedup.keep_first_copies, simhash_dedup.keep_one_of_each_group):
        kept = keep(table)
        assert kept.columns == table.columns
        got = sorted(((r.doc_id, r.text) for r in kept.collect()), key=lambda r: r[0] or 0)
        assert got[:3] == want and len(got) == 4 and got[3][0] == 9
    order = source_mixing.mixed_documents(table.withColumn("source", F.lit("s")))
    assert {(r.doc_id, r.text, r.mix_words) for r in order.collect()} == {(d, t, len(t.split())) for d, t in rows}


def test_links_by_bit_planes_are_those_by_distance():
    import numpy as np

    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2**64, 40, np.uint64)
    prints = np.unique(np.concatenate([centres ^ (np.uint64(1) << rng.integers(0, 64, 40).astype(np.uint64)) for _ in range(6)]))
    for radius in (1, 2, 3, 5):
        got = {(int(i), int(j)) for a, b in simhash_dedup.near_pairs(prints, np.full(len(prints), len(prints) - 1), radius)
               for i, j in zip(a, b)}
        n = len(prints)
        assert got == {(i, j) for i in range(n) for j in range(i + 1, n) if (int(prints[i]) ^ int(prints[j])).bit_count() <= radius}


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 95), (95, 93), (7, 7)], "a long, b long")
    assert tuples(components.smallest_reachable(links)) == {(i, 0) for i in range(1, 41)} | {(93, 90), (95, 90)}


def test_source_mix(docs, texts):
    rows = source_mixing.mix_sources(docs).collect()
    assert {r.doc_id: r["size"] for r in rows} == {d: len(plain.space_words(t)) for d, t in texts}
    source = {r.doc_id: r.source for r in docs.select("doc_id", "source").collect()}
    names = sorted({s for s in source.values() if s}) + [None]
    held = {s: sum(r["size"] for r in rows if source[r.doc_id] == s) for s in names}
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    capped: set = set()
    while True:  # share out, cap, share the excess again
        free = sum(held.values()) - sum(3 * held[s] for s in capped)
        share = {s: free * weight[s] / sum(weight[x] for x in names if x not in capped) for s in names if s not in capped}
        if not (over := {s for s in share if share[s] > 3 * held[s]}):
            break
        capped |= over
    for s in names:
        own = [r for r in rows if source[r.doc_id] == s]
        assert own[0].target == pytest.approx(share.get(s, 3 * held[s])) and abs(sum(r.taken for r in own) - own[0].target) <= 1
    assert all(0 <= r.taken <= 3 * r["size"] for r in rows)
    order = source_mixing.mixed_documents(docs).collect()
    assert sum(r.mix_words for r in order) == sum(r.taken for r in rows)
    assert all(0 <= r.mix_position <= 1 for r in order) and order == sorted(order, key=lambda r: r.mix_position)


def test_source_mix_counts_what_the_mix_holds(spark, monkeypatch):
    rows = [(1, "four words of text", "a")] * 5 + [(2, "word " * 60, "b"), (3, None, "b"), (3, None, "b"), (None, " ", None)]
    folder = run_folder(spark, "mix")
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{folder}/documents.parquet")
    table = spark.read.parquet(f"{folder}/documents.parquet")
    # Source a is due 80 * 5 / 8 = 50 words; the source without words leaves its share to the others, which makes 57.
    mix = source_mixing.mixed_documents(table).collect()
    assert [sum(r.mix_words for r in mix if r.source == s) for s in "ab"] == [57, 23]
    found = queries.source_mix(spark, folder).collect()
    assert sorted((r.doc_id or 0, r["size"], r.source_size, r.taken) for r in found) == [
        (0, 0, 0, 0), (1, 4, 20, 9), (1, 4, 20, 12), (1, 4, 20, 12), (1, 4, 20, 12), (1, 4, 20, 12), (2, 60, 60, 23), (3, 0, 60, 0), (3, 0, 60, 0)]
    assert all((r.first_position is None) == (r.taken == 0) for r in found)
    whole = source_mixing.mixed_documents
    monkeypatch.setattr(source_mixing, "mixed_documents", lambda *a, **k: whole(*a, **k).where("mix_repeat = 0"))
    assert sorted(r.taken for r in queries.source_mix(spark, folder).collect()) == [4] * 5 + [23]


def test_language_identification(spark):
    rng = random.Random(8)
    sounds = {"aa": "ka ri mo tu sela noka".split(), "bb": "strunk blef hold wift grumsk ent".split(), "cc": "жоло рупа нит авек".split()}
    rows = [(i, " ".join(rng.choice(sounds[lang]) for _ in range(rng.randrange(3, 40))), lang)
            for i, lang in enumerate(rng.choice(list(sounds)) for _ in range(400))]
    table = spark.createDataFrame(rows + [(900, None, "aa"), (901, "123 ?!", "bb"), (902, "", None)], "doc_id long, text string, lang string")
    model = language_id.train(table.where("doc_id % 4 != 2"))
    found = table.select("doc_id", "lang", language_id.language_of(F.col("text"), model).alias("f")).select("doc_id", "lang", "f.*").toDF(
        "doc_id", "lang", "found", "score").collect()
    held_out = [r for r in found if r.doc_id % 4 == 2 and r.doc_id < 900]
    assert sum(r.lang == r.found for r in held_out) >= 0.98 * len(held_out) and all(0 <= r.score <= 1 for r in found)
    assert {(r.found, r.score) for r in found if r.doc_id >= 900} == {("und", 0.0)}
    assert language_id.keep_identified(table, model).where("doc_id >= 900").isEmpty()
    nothing = language_id.train(table.where("false"))
    assert table.select(language_id.language_of(F.col("text"), nothing).alias("f")).select("f.lang").distinct().collect() == [("und",)]


def test_language_training_takes_each_text_once(spark):
    rows = [("the same again", "en")] * 3000 + [(f"text number {i}", "en") for i in range(90)] + [(f"texte {i}", "fr") for i in range(5)]
    drawn = language_id.training_texts(spark.createDataFrame(rows, "text string, lang string"), {"en": 91, "fr": 5}, 20).collect()
    assert len({(r.lang, r.text) for r in drawn}) == len(drawn)
    assert sorted(r.lang for r in drawn) == ["en"] * 20 + ["fr"] * 5


def test_texts_stay_where_no_language_was_learned(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 34", None), (3, None, "en")], "doc_id long, text string, lang string")
    assert tuples(language_id.keep_identified(docs, language_id.train(docs)).select("doc_id")) == {(1,)}


def test_web_archives_read_back(spark):
    rng = random.Random(2)
    html = [None, "", "é", "<p>same</p>", "<p>same</p>"] + [f"<html><body>{sentence(rng, 40)}</body></html>" for _ in range(60)]
    pages = spark.createDataFrame([(i, None if i % 9 == 0 else f"https://made.up/p {i}\r\n", h) for i, h in enumerate(html + html[5:15])],
                                  "page_id long, url string, html string")
    folder = run_folder(spark, "web-archives")
    assert warc_archive.write_archives(pages, folder, sample_bytes=9000, archive_bytes=4000) == 75
    read = {r.page_id: r for r in warc_archive.read_archives(spark, folder).collect()}
    want = {r.page_id: (r.html or "").encode() for r in pages.collect()}
    last = {payload: i for i, payload in sorted(want.items())}
    assert len(read) == len(want)
    for i, payload in want.items():
        r = read[i]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), warc_archive.payload_digest(payload))
        revisit = last[payload] != i
        assert (r.record_type, r.refers_to) == (("revisit", last[payload]) if revisit else ("response", None))
        assert revisit or bytes(r.payload) == payload


def test_web_archives_keep_each_payload_of_a_shared_or_missing_id(spark):
    rows = [(None, "A"), (None, "B"), (7, "A"), (7, "C"), (7, "D"), (8, "C"), (9, "A")]
    folder = run_folder(spark, "web-archives")
    pages = spark.createDataFrame([(i, None, h) for i, h in rows], "page_id long, url string, html string")
    assert warc_archive.write_archives(pages, folder) == len(rows)
    names = {warc_archive.payload_digest(h.encode()): h for _, h in rows}
    read = [(r.page_id, names[r.payload_digest], r.refers_to, r.payload and bytes(r.payload).decode())
            for r in warc_archive.read_archives(spark, folder).collect()]
    assert sorted(read, key=str) == sorted([(None, "A", 9, None), (None, "B", None, "B"), (7, "A", 9, None), (7, "C", 8, None),
                                            (7, "D", None, "D"), (8, "C", None, "C"), (9, "A", None, "A")], key=str)


def test_token_counts_across_blocks(spark, tmp_path):
    import numpy as np

    files = {"a": [5, 6, 0, 0, 7, 8, 9, 1, 2, 3, 4, 5, 0], "b": [1, 2, 3], "c": [], "d": [0], "e": [4, 0, 9]}
    for name, tokens in files.items():
        (tmp_path / f"{name}.tokens").write_bytes(np.array(tokens, "<u2").tobytes())
    for block in (2, 6, 1 << 20):
        got = token_counts.document_lengths(spark, str(tmp_path), 0, block_bytes=block)
        assert tuples(got.select(F.element_at(F.split("path", "/"), -1), "document", "n_tokens", "ended")) == {
            ("a.tokens", 0, 2, True), ("a.tokens", 1, 0, True), ("a.tokens", 2, 8, True), ("b.tokens", 0, 3, False),
            ("d.tokens", 0, 0, True), ("e.tokens", 0, 1, True), ("e.tokens", 1, 1, False)}


def test_empty_tables_and_missing_ids(spark, docs):
    empty, bench = docs.limit(0), docs.limit(0).select(F.col("doc_id").alias("item_id"), "text")
    odd = spark.createDataFrame([(None, "a b c " * 99), (None, "a b c " * 99), (4, "a b c " * 99)], "doc_id long, text string").selectExpr(
        "*", "CAST(null AS STRING) AS source")
    for table, n in ((empty, 0), (odd, 3)):
        assert exact_dedup.exact_duplicates(table).count() == n
        assert line_dedup.drop_repeated_lines(table).count() == n
        assert passage_dedup.drop_repeated_passages(table).count() == n
        assert suffix_dedup.cut_repeated_strings(table).count() == n
        assert simhash_dedup.near_duplicates(table).count() == n
        assert source_mixing.mix_sources(table).count() == n
        assert decontamination.benchmark_hits(table, bench).count() <= n
        assert source_mixing.mixed_documents(table).count() >= n
