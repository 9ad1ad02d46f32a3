"""Packing, page extraction, archiving, placement, vectors and secrets on small made-up rows."""

from __future__ import annotations

import base64
import gzip
import hashlib
import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from encore.llm import embedding_dedup, html_extraction, packing, secret_findings, secret_scan, sharding, warc_archive

DOCS = "doc_id long, text string"


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def test_the_fast_encoder_gives_the_tokenizers_ids(definition):
    encode, tokenizer = packing.encoder(definition), Tokenizer.from_str(definition)
    for text in ["", "Don't  stop\n\n now", "a<|endoftext|>b", "漢字 🎉 é\x00", " " * 5000, "x" * 5000, "12 345,67 ½"]:
        assert encode(text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_loses_and_repeats_no_token(spark, definition):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(["alpha", "beta", "gamma"], k=rng.choice([0, 3, 20, 70, 400])))) for i in range(150)]
    rows += [(500, None), (501, ""), (7, rows[7][1]), (None, "no id")]
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    got = packing.pack(docs, length=64, open_sequences=8).collect()
    tokenizer = Tokenizer.from_str(definition)
    want = sorted((str(i), [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]) for i, t in {*rows})
    texts: dict = {}
    for r in got:
        texts.setdefault(str(r["doc_id"]), {})[r["piece"]] = np.frombuffer(r["ids"], "<u4").tolist()
        assert r["length"] == len(r["ids"]) // 4 <= 64 and (r["piece"] == 0 or r["length"] == 64)
    assert sorted((i, sum((p[k] for k in sorted(p)), [])) for i, p in texts.items()) == want
    places: dict = {}
    for r in got:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for sequence in places.values():
        at = 0
        for offset, length in sorted(sequence):
            assert offset == at
            at += length
        assert at <= 64
    assert len(places) <= sum(r["length"] for r in got) / 64 * 1.1 + 3
    assert packing.pack(docs.limit(0)).count() == 0


def test_full_table_closes_the_fullest_sequence():
    places = packing.OpenSequences(10, 2)
    assert [places.place(n) for n in (7, 6, 5, 4, 5)] == [(0, 0), (1, 0), (2, 0), (1, 6), (2, 5)]


def test_least_cut_matches_all_labellings():
    rng = random.Random(2)
    for _ in range(300):
        n = rng.randint(1, 7)
        odds = [rng.randint(-6, 6) + 0.5 for _ in range(n)]
        edges = [(i, j, rng.randint(0, 5) + 0.25) for i in range(n) for j in range(i) if rng.random() < 0.6]
        cost = lambda x: sum(abs(o) for o, y in zip(odds, x) if (o > 0) != y) + sum(c for i, j, c in edges if x[i] != x[j])
        best = min(map(cost, itertools.product([False, True], repeat=n)))
        assert cost(html_extraction.least_cut(odds, edges)) == pytest.approx(best)


def test_main_text_of_pages(spark):
    story = "The first paragraph is long enough, with commas, to read as prose."
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><nav><a href=x>Home</a></nav>"
        "<script>var a='</p>'</script><!-- <p>no</p> --><div class='cookie-notice'>We use cookies, as all do.</div>"
        f"<article><header><h1>A &amp; B</h1></header><p>{story}<p>Two\n  <b>bo</b>ld&nbsp;words<br>here"
        "<div class='ad'>Buy this now.</div></article><aside>More links</aside>"
        "<form><label>Name</label></form><section id=comments><p>A reader writes a long reply, with commas, too.</p></section>"
        "<footer>&copy; Someone</footer></body></html>"
    )
    rows = [(1, page), (2, None), (3, ""), (4, "<nav>Only a menu</nav>"), (5, "<p " + "<" * 2000), (1, page)]
    pages = spark.createDataFrame(rows, "page_id long, html string").withColumn("text", F.lit("clash"))
    got = html_extraction.extract(pages)
    assert got.columns == ["page_id", "html", "text"]
    texts = [(r["page_id"], r["text"]) for r in got.collect()]
    assert texts.count((1, f"A & B\n{story}\nTwo bold words here")) == 2
    assert {(2, ""), (3, ""), (4, "")} <= set(texts) and len(texts) == 6
    assert html_extraction.extract(pages.limit(0)).count() == 0


@pytest.mark.parametrize(
    "tag, shown",
    [
        ("<svg class=icon viewBox='0 0 9 9'/>", ""),
        ("<svg><text>x</text></svg>", ""),
        ("<svg-icon name=a></svg-icon>", ""),
        ("<video-js id=v></video-js>", ""),
        ("<video src=v>", ""),
        ("<button title='a > b'>Press</button >", ""),
        ("<math><mi>x</mi><mo>=</mo><mn>1</mn></math>", "x=1"),
    ],
)
def test_text_after_a_tag_stays(tag, shown):
    blocks = html_extraction.read_blocks(f"<p>Before {tag} after.</p><p>The next one.</p><script>var a = 1")
    assert [b.text for b in blocks] == [" ".join(f"Before {shown} after.".split()), "The next one."]


@pytest.mark.parametrize(
    "start, end",
    [
        ("<form id=page action='/'>", "</form>"),
        ("<div class='overflow-hidden'>", "</div>"),
        ("<div style='overflow:hidden'>", "</div>"),
        ("<div class='sidebar-right'>", "</div>"),
        ("<article class='post category-social'>", "</article>"),
        ("<aside><main>", "</main></aside>"),
        ("<div class='social'><article>", "</article></div>"),
    ],
)
def test_text_in_a_wrapper_with_a_listed_name_stays(start, end):
    story = ["A first paragraph, long enough to be read as prose.", "A second one follows it, and it is just as long."]
    reply = "A reader replies at length, in sentences, and with more words than the story itself has. " * 3
    page = (
        f"<body><nav><a href=x>Home</a></nav>{start}<p>{story[0]}</p><div class=sidebar><p>Some more about the people here.</p></div>"
        f"<p>{story[1]}</p><div id=comments><p>{reply}</p></div><div hidden><p>Not shown to anyone who reads it.</p></div>{end}"
        "<footer><p>All rights reserved by the owner of this page.</p></footer></body>"
    )
    weights = np.array([-1.0, 0.5, -3, 1, 1, 1, -1])
    assert html_extraction.main_text(page, weights).split("\n") == story


def test_archive_round_trip(spark, tmp_path):
    rows = [(3, "u3", "same é"), (1, "u1", "same é"), (2, None, "other"), (5, "u5", None), (4, "u4", ""), (1, "u1", "same é"), (None, "u", "other")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit("clash"))
    when = F.lit("2024-05-06 07:08:09").cast("timestamp")
    archive = warc_archive.archive_pages(pages, when)
    assert archive.payloads.count() == 3
    sha1 = lambda x: base64.b32encode(hashlib.sha1((x or "").encode()).digest()).decode()
    first = {"same é": 1, "other": 2, "": 4}
    want = [(i, len((h or "").encode()), sha1(h), *(("response", None) if first[h or ""] == i else ("revisit", first[h or ""]))) for i, _, h in rows]
    assert sorted(map(tuple, warc_archive.record_summaries(archive).collect()), key=str) == sorted(want, key=str)
    payloads = [(r["id"], bytes(r["payload"]).decode()) for r in warc_archive.original_records(archive).collect()]
    assert sorted(payloads, key=str) == sorted(((i, h or "") for i, _, h in rows), key=str)
    warc_archive.write_warc_files(archive, str(tmp_path / "warc"))
    data = b"".join(gzip.open(p).read() for p in sorted((tmp_path / "warc").glob("*.gz")))
    seen = 0
    while data:  # each record is as long as its header says
        head, _, rest = data.partition(b"\r\n\r\n")
        size = int(head.rpartition(b"Content-Length: ")[2])
        assert head.startswith(b"WARC/1.1\r\n") and rest[size : size + 4] == b"\r\n\r\n"
        data, seen = rest[size + 4 :], seen + 1
    assert seen == len(rows)
    longer = warc_archive.record_summaries(warc_archive.archive_pages(pages, when, min_revisit_bytes=6))
    assert {r["id"] for r in longer.collect() if r["record_type"] == "revisit"} == {3}
    assert warc_archive.record_summaries(warc_archive.archive_pages(pages.limit(0), when)).count() == 0


def test_lookup_table_is_even_and_stable():
    names = sharding.shard_names(20)
    table = sharding.lookup_table(names, 2003)
    counts = np.bincount(table)
    assert counts.max() - counts.min() <= 1
    assert [names[k] for k in table] == [names[::-1][k] for k in sharding.lookup_table(names[::-1], 2003)]
    fewer = sharding.lookup_table(names[:-1], 2003)
    assert sum(a != b for a, b in zip(table, fewer) if a != 19) < 0.1 * 2003


def test_placement_and_written_shards(spark, tmp_path):
    rows = [(i % 400, f"t{i}") for i in range(800)] + [(None, f"n{i}") for i in range(200)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("shard", F.lit("clash"))
    names = sharding.shard_names(4)
    placed = sharding.place(docs, "doc_id", names).collect()
    homes: dict = {}
    for r in placed:
        homes.setdefault(r["doc_id"], set()).add(r["shard"])
    assert len(placed) == 1000 and homes.pop(None) == set(names) and all(len(x) == 1 for x in homes.values())
    sharding.write_shards(docs, "doc_id", names, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).groupBy("shard").count().count() == 4


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 32))
    near = [(c + rng.normal(scale=s, size=32)) for c in centres for s in (0.02, 0.1, 0.2, 0.3) for _ in range(12)]
    rows = [(i, [float(np.float32(v)) for v in x], int(i % 5 == 0)) for i, x in enumerate([*near, *rng.normal(size=(300, 32))])]
    rows += [(2000, rows[3][1], rows[3][2]), (2001, rows[3][1], rows[3][2])]
    odd = [(3000, None, 1), (3001, [], 1), (3002, [0.0] * 32, 1), (3003, [None, 1.0], 1), (3004, [float("nan")] * 32, 1), (3005, rows[3][1], None), (3006, [1.0, 2.0], 1)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").withColumn("n", F.lit(1))
    # A small block splits the buckets, so links between blocks count too.
    got = {r["vec_id"]: r for r in embedding_dedup.near_vectors(frame, bucket_bits=4, block=20).collect()}
    x = np.array([r[1] for r in rows], np.float64)
    unit, label = x / np.linalg.norm(x, axis=1)[:, None], np.array([r[2] for r in rows])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    found = np.array([got[r[0]]["n_links"] for r in rows])
    assert (found <= linked.sum(1)).all() and found.sum() >= 0.99 * linked.sum() > 500
    ids = np.array([r[0] for r in rows])
    group = ids.copy()
    for _ in rows:
        group = np.minimum(group, np.where(linked, group, 10**6).min(1))
    assert np.mean([got[i]["component_id"] == g for i, g in zip(ids.tolist(), group)]) > 0.99
    assert all((got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True) for i, _, _ in odd)
    assert embedding_dedup.near_vectors(frame.limit(0)).count() == 0


def test_code_estimates_are_unbiased_and_bounded():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(1, 64))
    y = 0.8 * x / np.linalg.norm(x) + 0.6 * (z := rng.normal(size=(1, 64)) - 0) / np.linalg.norm(z)
    x, y = x / np.linalg.norm(x), y / np.linalg.norm(y)
    seen = []
    for t in range(200):
        estimate, error = embedding_dedup.cosine_bounds(*embedding_dedup.codes(x, t), y @ embedding_dedup.rotation(64, t))
        seen.append(estimate[0, 0])
        assert abs(estimate[0, 0] - (x @ y.T)[0, 0]) <= error[0]
    assert np.mean(seen) == pytest.approx((x @ y.T)[0, 0], abs=0.03)


@pytest.mark.parametrize("n_vectors", [0, 30_000, 10**6])
def test_vectors_at_the_threshold_meet_at_every_size(n_vectors):
    bits, turns = embedding_dedup.bits_and_rotations(n_vectors)
    assert n_vectors / 2**bits <= 32 and (bits, turns) >= (10, 16)
    rng = np.random.default_rng(8)
    x, noise = rng.normal(size=(2, 4_000, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    noise -= (noise * x).sum(1)[:, None] * x
    y = 0.93 * x + np.sqrt(1 - 0.93**2) * noise / np.linalg.norm(noise, axis=1)[:, None]
    meets = np.zeros(len(x), bool)
    for t in range(turns):
        meets |= (embedding_dedup.codes(x, t)[0][:, :bits] == embedding_dedup.codes(y, t)[0][:, :bits]).all(1)
    assert meets.mean() >= 0.99


def test_secrets_and_false_alarms(spark):
    # All tokens and checksums here are made up from hashes.
    value = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    findings = [(f'some words token = "{value(i)}" more', value(i), 1) for i in range(60)]
    findings += [(f"some words commit {value(i)} more", value(i), 0) for i in range(60, 120)]
    findings = spark.createDataFrame(findings, "text string, value string, secret int")
    text = f'é a token = "{value(500)}" and then commit {value(501)} or token = "{value(502)}"'
    rows = [(1, text), (1, text), (2, None), (3, ""), (4, "nothinghere"), (None, f'token = "{value(503)}"')]
    docs = spark.createDataFrame(rows, DOCS).withColumn("candidate", F.lit("clash"))
    got = secret_scan.scan(docs, findings).collect()
    assert sorted((str(r["doc_id"]), r["candidate"]) for r in got) == sorted([("1", value(500)), ("1", value(502)), ("None", value(503))])
    assert all(text[r["start"] : r["start"] + r["length"]] == r["candidate"] for r in got if r["doc_id"] == 1)
    assert secret_scan.scan(docs.limit(0), findings).count() == 0


def test_values_after_a_credential_word_are_candidates(spark):
    # All passwords and keys here are made up.
    texts = {
        'password = "Tr0ub4dor3"': "Tr0ub4dor3",
        "DB_PASSWORD: 'p@ss w!rd#.'": "p@ss w!rd#.",
        "my_long_secret_token_12=ab!c, next": "ab!c",
        '{"apiKey": "QwErTyUiOpAsDfGhJkLz"}': "QwErTyUiOpAsDfGhJkLz",
        'the passphrase "x.y"': "x.y",
        "pwd=hunter2.": "hunter2",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    got = {r["id"]: (r["start"], r["candidate"]) for r in secret_scan.candidates(docs).collect()}
    assert got == {i: (text.index(value), value) for i, (text, value) in enumerate(texts.items())}


def test_forms_of_secret_that_no_example_has(spark):
    # All credentials here are made up; none is in use anywhere.
    mixed = lambda i, n: base64.b64encode(hashlib.sha512(str(i).encode()).digest()).decode().translate({43: "x", 47: "y"})[:n]
    body = "\n".join(base64.b64encode(hashlib.sha256(str(i).encode()).digest() * 2).decode()[:64] for i in range(6))
    secrets = {
        "cloud key id": ("The key is {} for the bucket.", "AKIA" + base64.b32encode(hashlib.sha1(b"5").digest()).decode()[:16]),
        "database": ("connect to postgres://app:{}@db.internal:5432/main now", "s3cr3tPw9"),
        "web token": ("curl with {} in it", f"eyJhbGciOiJIUzI1NiJ9.eyJ{mixed(1, 40)}.{mixed(2, 43)}"),
        "private key": ("-----BEGIN RSA PRIVATE KEY-----\n{}\n-----END RSA PRIVATE KEY-----", body),
        "repository": ("git clone with {} works", "ghp_" + mixed(3, 36)),
        "client": ("clientSecret: '{}'", mixed(4, 32)),
        "password": ('password = "{}"', "Tr0ub4dor3"),
    }
    harmless = {
        "checksum": ("sha1 {} of the file", hashlib.sha1(b"1").hexdigest()),
        "commit": ("fixed in commit {} yesterday", hashlib.sha1(b"2").hexdigest()),
        "path": ("see docs/2024/01/{} for more", "annual-report-2024-final"),
    }
    rows = [(i, text.format(value)) for i, (text, value) in enumerate([*secrets.values(), *harmless.values()])]
    docs = spark.createDataFrame([*rows, (99, "words " * 200_000)], DOCS)
    found = {r["doc_id"]: r["candidate"].strip() for r in secret_scan.scan(docs, secret_findings.labelled_findings(docs)).collect()}
    assert found == {i: value for i, (_, value) in enumerate(secrets.values())}
    empty = docs.limit(0)
    assert secret_scan.scan(empty, secret_findings.labelled_findings(empty)).count() == 0


# What these two pages say is made up.
RIVER = "The river rose by two metres overnight, and the old bridge was closed to traffic until the morning."
COUNCIL = "The council said on Tuesday that searches by boat had ended, and that nobody was missing."
#: Weights of text shapes as pages with telling elements give them.
SHAPE_WEIGHTS = np.array([0.3, 1.2, -6.5, -2.0, 2.1, 3.3, -3.7])


@pytest.mark.parametrize("inner", ["text-alert", "form-group", "search-results-analysis"])
def test_neighbours_outweigh_a_doubtful_name(inner):
    page = f"<nav><a href='/'>Home</a></nav><article><h1>Flood</h1><p>{RIVER}</p><div class='{inner}'><p>{COUNCIL}</p></div><p>{RIVER}</p></article>"
    assert html_extraction.main_text(page, SHAPE_WEIGHTS) == "\n".join(["Flood", RIVER, COUNCIL, RIVER])
    notice = page.replace(inner, inner.split("-")[0] if inner != "text-alert" else "alert")
    assert COUNCIL not in html_extraction.main_text(notice, SHAPE_WEIGHTS)


def test_the_cut_settles_short_blocks_where_no_element_tells():
    top = "<div><ul><li><a href='/'>Home</a></li><li><a href='/n'>News</a></li></ul></div>"
    side = "<div><h3>Popular posts</h3><ul><li><a href='/a'>Ten ways to cook rice</a></li><li><a href='/b'>Best hats</a></li></ul></div>"
    parts = ["<h1>Flood closes bridge</h1>", f"<p>{RIVER}</p>", "<ul><li>one closed bridge</li><li>no damage</li></ul>", f"<p>{COUNCIL}</p>"]
    table = "<table><tr><td>Monday</td><td>1.2 m</td></tr></table>"
    page = f"<body>{top}<div>{''.join(parts)}{table}<p>{RIVER}</p></div>{side}<div>© 2024 Example | <a href='/p'>Privacy</a></div></body>"
    want = ["Flood closes bridge", RIVER, "one closed bridge", "no damage", COUNCIL, "Monday", "1.2 m", RIVER]
    assert html_extraction.main_text(page, SHAPE_WEIGHTS).split("\n") == want
