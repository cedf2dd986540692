"""Sketches, token attribution, licences, transcripts and archives on small invented rows."""

import gzip
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlake.llm import archives, attribution, licenses, sketches, transcripts

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_sketches_estimate_containment_and_merge():
    words = [f"w{i}" for i in range(6000)]
    whole, part, other = (sketches.sketch(" ".join(w)) for w in (words, words[1000:1600], words[::-1]))
    assert sketches.containment(whole, part) > 0.95 and sketches.containment(whole, other) < 0.05
    for text in ("", "a", "a b c", " ".join(words[:50])):
        own = sketches.sketch(text)
        assert (sketches.from_text(sketches.to_text(own)) == own).all() and sketches.containment(own, own) == 1
    a, b = sketches.sketch("x y"), sketches.sketch(" ".join(words[:900]))
    assert (sketches.merge(a, b) == np.union1d(a[a < 2**32], b)).all()


def test_each_document_meets_the_next(spark):
    texts = {i: f"text {i} " * (i + 1) for i in range(0, 90, 3)} | {4: None, 5: ""}
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, run int")
    got = {r["doc_id"]: r for r in sketches.neighbour_fingerprints(docs).collect()}
    ids = sorted(texts)
    assert sorted(got) == ids
    for i, after in zip(ids, ids[1:] + ids[:1]):
        edited = sketches.half_replaced(texts[i] or "", texts[after] or "")
        assert got[i]["edited_fingerprint"] == sketches.to_text(sketches.sketch(edited))
        assert got[i]["n_chars"] == len(texts[i] or "")
    odd = spark.createDataFrame([(None, "a"), (3, "b"), (3, "b"), (3, "c")], "doc_id long, text string")
    assert sketches.neighbour_fingerprints(odd).count() == 4 and sketches.neighbour_fingerprints(docs.limit(0)).count() == 0


def test_rows_with_one_id_are_dealt_over_many_runs(spark, tmp_path):
    rows = spark.range(0, 3000, 1, 5).selectExpr("if(id % 3 = 0, null, if(id % 3 = 1, 7, id)) doc_id", "if(id < 900, 'same made-up text', 'text ' || id) text")
    rows.write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    dealt = sketches.with_next(docs)
    sizes = [r["count"] for r in dealt.where("not copy").groupBy("run").count().collect()]
    assert sum(sizes) == 3000 and max(sizes) < 800 and dealt.where("copy").count() == len(sizes)
    found = sketches.neighbour_fingerprints(docs).groupBy("doc_id").count().collect()
    assert {r["doc_id"]: r["count"] for r in found} == {r["doc_id"]: r["count"] for r in docs.groupBy("doc_id").count().collect()}


def test_boundary_tokens_follow_the_rule():
    tokens, ends = np.array([[0, 2], [2, 9], [9, 10]]), np.array([3, 7, 10])
    assert [attribution.attribute(tokens, ends, r).tolist() for r in attribution.RULES] == [[2, 0, 1], [1, 0, 2], [1, 1, 1]]


def test_sections_add_up_to_the_document(spark):
    docs = spark.createDataFrame([(1, "one two\nthree\n\nfour", 5), (2, None, 5), (None, "x", 5)], "doc_id long, text string, section int")
    got = sorted(tuple(r) for r in attribution.section_tokens(docs.where("doc_id > 0"), TOKENIZER).collect())
    assert got == [(1, 0, 0, 8, 2), (1, 1, 8, 14, 1), (1, 2, 14, 15, 0), (1, 3, 15, 19, 1), (2, 0, 0, 0, 0)]
    assert attribution.section_tokens(docs, TOKENIZER).count() == 6


def test_licences_are_found_by_wording(spark):
    mit = "The MIT License\n"[4:] + "\nCopyright (c) 2019 Nobody\n\n" + licenses.KNOWN[0][1].replace("sublicense", "sublicence").upper()
    rows = [(1, mit), (2, "Text.\nReleased under the MIT Licence\nlicensed under CC BY-NC 4.0!"), (3, None), (None, "license to x")]
    found = licenses.scan(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, digest string"))
    assert "Python" not in found._jdf.queryExecution().toString()
    assert [(r["doc_id"], r["license"], r["notices"]) for r in found.orderBy(F.asc_nulls_last("doc_id")).collect()] == [
        (1, "MIT", []), (2, None, ["CC-BY-NC-4.0", "MIT"]), (3, None, []), (None, None, [])]


def test_every_known_licence_is_found_under_its_usual_heading(spark):
    headings = {"MIT": "The MIT License (MIT)", "ISC": "ISC License", "0BSD": "BSD Zero Clause License", "BSD-2-Clause": "BSD 2-Clause License",
                "BSD-3-Clause": "BSD 3-Clause License", "Zlib": "zlib License", "Unlicense": "The Unlicense"}
    rows = [(name, f"{headings[name]}\n\nCopyright (c) Made-up Authors\nCopyright Jane Nobody\n\n{text}" if name in headings else text)
            for name, text in licenses.KNOWN]
    texts = dict(rows)
    rows += [("BSD-3-Clause", texts["BSD-3-Clause"].replace("copyright holder nor", "Nobody Ltd nor").replace("COPYRIGHT HOLDERS AND", "NOBODY LTD AND")),
             ("Apache-2.0", texts["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "Jane Nobody")),
             ("Apache-2.0", texts["Apache-2.0"].split("APPENDIX")[0]),
             ("MIT", "Contributors, all made up:\n" + "Jane Nobody of Nowhere <jane@nowhere.invalid>\n" * 40 + texts["MIT"]), (None, texts["MIT"].replace("free of charge", "for a fee"))]
    found = licenses.scan(spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string"))
    assert [r["license"] for r in found.orderBy("doc_id").collect()] == [name for name, _ in rows] and len(texts) > 18


def test_notices_are_found_inside_lines(spark):
    notices = {"(c) 2020 Nobody. Distributed under the BSD 3-Clause License. More text.": ["BSD-3-Clause"],
               "SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
               "under the terms of the GNU Lesser General Public License": [],
               "modify it under the terms of the GNU General Public License\nas published by the Free Software Foundation; either version 2 of": ["GPL-2.0"],
               "This is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
               "Released under MIT.": ["MIT"], "Distributed under BSD-3-Clause.": ["BSD-3-Clause"],
               "A license to print money, says MIT.": []}
    found = licenses.scan(spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string"))
    assert [r["notices"] for r in found.orderBy("doc_id").collect()] == list(notices.values())


def made_up_messages(spark):
    """Invented conversations; every third message lacks its speaker marker."""
    rows = [(c, t, ["user", "assistant"][t % 2], ("" if (c + t) % 3 == 0 else ["User: ", "Bot: "][t % 2]) + "hello " * (1 + t % 2 * 9))
            for c in range(30) for t in range(2 + c)]
    return spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")


@pytest.mark.parametrize("block", [1000, 4])
def test_roles_are_recovered_in_blocks_of_any_size(spark, monkeypatch, block):
    monkeypatch.setattr(transcripts, "BLOCK_MESSAGES", block)
    rows = made_up_messages(spark)
    model = transcripts.learn(rows)
    got = transcripts.turns(rows, model).join(rows.withColumnRenamed("role", "true"), ["conv_id", "turn"]).collect()
    assert len(got) == rows.count() and all(r["role"] == r["true"] and ": " not in r["rendered"] for r in got)
    odd = spark.createDataFrame([(None, None, None), (1, 0, "a"), (1, 0, "a")], "conv_id long, turn int, text string")
    assert transcripts.turns(odd, model).count() == 3 and transcripts.turns(odd.limit(0), model).count() == 0


def test_any_number_of_speakers_and_openings_that_are_text(spark):
    """Made-up chats of 300 pairs of speakers, with names of any length; "Note:" opens messages of both roles."""
    names = {c: [f"Visitor{'x' * (c % 30)}{c}", f"helper-{c}"] for c in range(300)}
    rows = [(c, t, ["user", "assistant"][t % 2], f"{['Note', names[c][t % 2]][t < 6]}: water the plants") for c in names for t in range(8)]
    rows += [(1000, 0, "user", "http://a.invalid is down"), (1000, 1, "assistant", "Todo: restart it")]
    chats = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {(r["conv_id"], r["turn"]): r for r in transcripts.turns(chats, transcripts.learn(chats)).collect()}
    assert len(got) == len(rows)
    for conversation, turn, role, text in rows:
        kept = text if turn > 5 or conversation == 1000 else "water the plants"
        assert got[conversation, turn]["rendered"] == f"<|{role}|>\n{kept}\n<|end|>"


def test_no_block_outgrows_its_limit(spark, monkeypatch):
    monkeypatch.setattr(transcripts, "BLOCK_MESSAGES", 50)
    rows = spark.range(1000).selectExpr("if(id < 600, null, 7L) conv_id", "if(id < 300, null, int(id % 3)) turn", "if(id < 200, null, 'made-up') text")
    blocks = transcripts.in_blocks(rows)
    ends = blocks.groupBy("conv_id", "block").agg(F.count("*").alias("n"), F.min("turn").alias("low"), F.max("turn").alias("high"))
    found = [tuple(r) for r in ends.orderBy("conv_id", "block").collect()]
    assert sum(r[2] for r in found) == 1000 and max(r[2] for r in found) <= 50
    assert all(a[4] <= b[3] for a, b in zip(found, found[1:]) if a[0] == b[0])


def test_repeated_turns_count_once(spark):
    rows = [(None, 0, "user", "a")] * 40 + [(None, 1, "assistant", "b")] * 40
    model = transcripts.learn(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    user, assistant = (transcripts.ROLES.index(role) for role in ("user", "assistant"))
    assert np.isclose(np.exp(model.moves[user, assistant]), 41 / 43) and np.isclose(np.exp(model.first[user]), 41 / 43)


def test_viterbi_finds_the_best_of_all_paths():
    rng, roles = np.random.default_rng(1), len(transcripts.ROLES)
    model = transcripts.Model({}, {})
    model.moves, model.first = rng.normal(size=(roles, roles)), rng.normal(size=roles)
    emits = list(rng.normal(size=(5, roles)))
    paths = np.stack(np.meshgrid(*[range(roles)] * 5), -1).reshape(-1, 5)
    score = model.first[paths[:, 0]] + sum(model.moves[paths[:, i], paths[:, i + 1]] for i in range(4)) + sum(e[paths[:, i]] for i, e in enumerate(emits))
    assert model.roles(model.first, np.zeros(roles), emits) == [transcripts.ROLES[i] for i in paths[score.argmax()]]


def arc_file(second, bodies):
    fields = "URL IP-address Archive-date Content-type " + ("Result-code Checksum Location Offset Filename " if second else "") + "Archive-length"
    block = f"{second + 1} 0 Made-up\n{fields}\n".encode()
    out = b"filedesc://x.arc 0.0.0.0 20010203 text/plain %d\n%s\n" % (len(block), block)
    for url, body in bodies:
        out += f"{url} 192.0.2.7 20010203040506 text/html {'200 - - 0 x.arc ' if second else ''}{len(body)}\n".encode() + body + b"\n"
    return out


def test_archives_survive_conversion(spark, tmp_path):
    head, same = b"HTTP/1.0 200 OK\r\nX: 1\r\n\r\n", b"\xff\x00raw\r\n\r\nWARC/1.0 " * 20
    first = [("http://a/x y", head + same), ("dns:a", b"1.2.3.4"), ("http://b/", head), ("http://c/", head + b"short")]
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc/1.arc").write_bytes(arc_file(0, first))
    (tmp_path / "arc/2.arc.gz").write_bytes(gzip.compress(arc_file(1, [("http://d/", head + same), ("http://e/", head + b"short")])))
    records = archives.read_arc(spark, str(tmp_path / "arc"))
    archives.write_warc(records, str(tmp_path / "warc"), F.col("uri"))
    got = {r["uri"]: r for r in archives.read_warc(spark, str(tmp_path / "warc")).collect()}
    assert {u: r["type"] for u, r in got.items()} == {"http://a/x y": "response", "dns:a": "resource", "http://b/": "response",
                                                      "http://c/": "response", "http://d/": "revisit", "http://e/": "response"}
    assert bytes(got["http://a/x y"]["payload"]) == same and bytes(got["dns:a"]["payload"]) == b"1.2.3.4"
    assert got["http://d/"]["refers_to"] == got["http://a/x y"]["record_id"] and got["http://d/"]["payload_bytes"] == len(same)
    assert got["http://e/"]["date"] == "2001-02-03T04:05:06Z"


def test_archives_keep_odd_records(spark, tmp_path):
    page = "made-up page " * 20
    rows = [("urn:a", "http://a.invalid/x\r\n\r\ny", page), ("urn:b", None, page), ("urn:c", "http://a.invalid", ""), ("urn:d", "http://a.invalid", "WARC/1.0\r\n")]
    records = spark.createDataFrame(rows, "record_id string, uri string, html string").select(
        "record_id", "uri", F.lit(None).cast("string").alias("date"), F.lit(None).cast("string").alias("ip"), F.lit("text/html").alias("mime"),
        F.lit("response").alias("type"), F.lit("HTTP/1.1 200 OK\r\n\r\n").cast("binary").alias("headers"), F.col("html").cast("binary").alias("payload"),
        F.octet_length("html").cast("long").alias("payload_bytes"), F.sha2("html", 256).alias("digest"))
    archives.write_warc(records, str(tmp_path / "warc"), F.lit(None).cast("long"))
    got = archives.read_warc(spark, str(tmp_path / "warc")).orderBy("record_id").collect()
    assert [(r["record_id"], r["uri"], r["type"], r["refers_to"], bytes(r["payload"]).decode()) for r in got] == [
        ("urn:a", "http://a.invalid/x%0D%0A%0D%0Ay", "response", None, page), ("urn:b", None, "revisit", "urn:a", ""),
        ("urn:c", "http://a.invalid", "response", None, ""), ("urn:d", "http://a.invalid", "response", None, "WARC/1.0\r\n")]
    archives.write_warc(records.limit(0), str(tmp_path / "none"), F.col("payload_bytes"))
    assert archives.read_warc(spark, str(tmp_path / "none")).count() == 0
