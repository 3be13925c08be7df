"""Deduplication, search and archives against brute force on small rows."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import random
import re
import zipfile

import numpy as np
import pytest

from ledgerline.llm import components, exact_dedup, near_dedup, topk_search, web_archive

DOCS = "doc_id long, text string, keep_id string, component int"


def made_up_docs() -> list[tuple[int, str | None, str, int]]:
    """Random word sequences with exact copies, edited copies, odd white space and missing texts."""
    pick = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(pick.choices(words, k=pick.choice([1, 2, 5, 40, 150]))) for _ in range(60)]
    for text in texts[:40]:
        for edits in (0, 1, 3, 6):
            own = text.split()
            for _ in range(edits):
                own[pick.randrange(len(own))] = pick.choice(words)
            texts.append(pick.choice([" ", "\n", " \t "]).join(own).replace("w1", "W1"))
    texts += [None, "", " ", " ", None]
    return [(i * 3 % 1000 + 1, t, "clash", 1) for i, t in enumerate(texts)]


def made_up_family() -> list[tuple[int, str, str, int]]:
    """Edited versions of one text, most of them too far from each other for a link, and edits of those."""
    pick = random.Random(5)
    words = [f"w{i}" for i in range(2000)]
    texts = [pick.choices(words, k=120)]
    for i in range(160):
        own = list(texts[0] if i < 120 else texts[pick.randrange(1, 120)])
        for _ in range(10 if i < 120 else 4):
            own[pick.randrange(len(own))] = pick.choice(words)
        texts.append(own)
    return [(i, " ".join(t), "clash", 1) for i, t in enumerate(texts)]


def test_exact_duplicates(spark):
    rows = made_up_docs()
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t, *_ in rows}
    found = {r["doc_id"]: r for r in exact_dedup.exact_duplicates(spark.createDataFrame(rows, DOCS).repartition(5)).collect()}
    assert found.keys() == plain.keys()
    for i, text in plain.items():
        same = [j for j in plain if plain[j] == text]
        want = (i, min(same), len(same), min(same) == i, hashlib.sha256(text.encode()).hexdigest())
        assert tuple(found[i]) == want
    assert exact_dedup.exact_duplicates(spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize(("made_up", "size", "centres"), [(made_up_docs, 2, 512), (made_up_docs, 5, 512), (made_up_family, 2, 512), (made_up_family, 2, 8)])
def test_near_duplicates(spark, monkeypatch, made_up, size, centres):
    monkeypatch.setattr(near_dedup, "CENTRES", centres)  # few centres take several rounds
    rows = made_up()

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()

    sets = {i: shingles(t) for i, t, *_ in rows}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, DOCS).repartition(3), size, 80).collect()
    assert {tuple(r) for r in found} == {(i, len(sets[i]), group[i], group[i] == i) for i in sets}
    assert near_dedup.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(50, i) for i in range(51, 80)] + [(79, 30), (5, 5)]
    found = {r["node"]: r["component"] for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(21)}, **{i: 30 for i in [30, *range(50, 80)]}}


def test_top_k_equals_brute_force(spark):
    pick = np.random.default_rng(2)
    rows = [(int(i), [float(x) for x in pick.integers(-3, 4, 6) / 4], 1) for i in range(400)]
    rows += [(401, None, 1), (402, [1.0, None], 1), (403, [float("nan")] * 6, 1), (404, [float("inf")] * 6, 1), (405, [], 1), (450, [0.5], 1)]
    vectors = topk_search.scaled_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank int"))
    found = topk_search.search_top_k(vectors, vectors.where("vec_id % 50 = 0")).collect()
    whole = {i: np.array([int(np.floor(256 * x)) for x in v] + [0] * (6 - len(v))) for i, v, _ in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    want = set()
    for q in (i for i in whole if i % 50 == 0):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in whole if i != q)[:5]
        want |= {(q, n, i, -s) for n, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in found} == want
    assert topk_search.search_top_k(vectors.limit(0), vectors.limit(0)).count() == 0
    assert topk_search.scores(np.full((1, 2), 2**40), np.full((1, 2), 2**40)).tolist() == [[2**63 - 1]]


def test_archives_round_trip(spark, scratch_dir):
    pages = [(1, "http://a.example/ x", "<p>one</p>", "k"), (2, None, "<p>one</p>", "k"), (3, "http://b.example/", None, "k"), (4, "b\r\nX: y", "", "k"), (5, "c", "é\r\n\r\n" * 9, "k")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, record_type string").repartition(3)
    found = {r["page_id"]: r for r in web_archive.read_archives(web_archive.write_archives(table, f"{scratch_dir}/archives")).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in found.items()} == {
        1: ("response", None), 2: ("revisit", 1), 3: ("response", None), 4: ("revisit", 3), 5: ("response", None)
    }
    digest = lambda html: base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
    assert {i: r["payload_digest"] for i, r in found.items()} == {page[0]: digest(page[2]) for page in pages}
    assert bytes(found[5]["payload"]) == pages[4][2].encode() and found[2]["payload_bytes"] == 10
    assert web_archive.read_archives(web_archive.write_archives(table.limit(0), f"{scratch_dir}/none")).count() == 0


def test_records_have_all_fields_that_warc_requires():
    for refers_to in (None, 7):
        head = gzip.decompress(web_archive.warc_record(9, "http://a.example/", b"x" * 3_000_000, "D", refers_to, "2024-05-31T12:00:00Z"))
        fields = web_archive.parse_headers(head.partition(b"\r\n\r\n")[0])
        assert {"warc-type", "warc-record-id", "warc-date", "content-length"} <= fields.keys()
        assert fields["warc-date"] == "2024-05-31T12:00:00Z"


def test_large_package_directory(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)  # small files then get the fields of files over 4 GB
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as package:
        package.comment = b"PK\x05 comment"
        for name in ("a", "b"):
            package.writestr(name, name * 300)
    members = web_archive.zip_members(file, len(file.getvalue()))
    assert [m.name for m in members] == ["a", "b"]
    assert [web_archive.read_at(file, web_archive.data_start(file, m), m.size) for m in members] == [b"a" * 300, b"b" * 300]


def test_near_duplicates_refuse_what_signatures_would_miss(spark):
    with pytest.raises(ValueError, match="80 or more"):
        near_dedup.near_duplicates(spark.createDataFrame([], DOCS), percent=60)
