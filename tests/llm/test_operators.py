"""Corpus operators against brute force, round trips and held-out accuracy, with odd rows."""

import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm import fingerprints, html_text, language, licenses, mixing, neighbours, packing, quality, token_files, tokens
from tillroll.llm.tokens import TextEncoder, tokenizer_path

DOCUMENTS = "doc_id long, text string, lang string, source string, size string"


@pytest.fixture()
def documents(spark, prose):
    """Made-up documents with NULLs, empty, blank, repeated and very long texts, and a clashing column."""
    rows = [(i, prose(20 + 13 * i, i), "en", f"s{i % 4}", "clash") for i in range(30)]
    rows += [(40, None, None, None, None), (41, "", "en", "s1", ""), (42, " \n\t ", "en", None, ""), (43, prose(30_000, 7), "en", "s0", "")]
    rows += [(44, "é ́a  b\n<|endoftext|> it's 2,5!", "en", "s2", ""), (5, prose(85, 5), "en", "s1", "clash"), (None, "no id", None, "s3", None)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


@pytest.fixture()
def nothing(spark):
    return spark.createDataFrame([], DOCUMENTS)


def whole_ids(name, texts, end):
    """The ids that the tokenizers library itself gives each whole text."""
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, end] for t in texts]


ODD_TEXTS = [
    "a <|endoftext|> b", "<|ENDOFTEXT|>", "\n\n a", "a \n b", "a  b", " a", "  a ", "a\n \nb", "e\u0301 \u0301a \u00b2 \u00bd\u00bda",
    "\u6c49\u5b57 \u8868 12", "a\x1c b\x1f \x01 c\x01d", "", "a\u00a0b \u2028 c", "\ufb05 \u00df \u0130 \u0391\u03a3 \u03a3", "x'S x's don't 'll", "\U0001f642 \U0001f642a",
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_those_of_the_library(documents, name):
    texts = [r.text or "" for r in documents.collect()] + ODD_TEXTS
    encoder = TextEncoder(tokenizer_path(name))
    expected = [np.array(ids[:-1], "<u4").tobytes() for ids in whole_ids(name, texts, 0)]
    assert encoder.pattern is not None
    assert encoder.encode(texts) == encoder.encode(texts) == expected


def test_ids_stay_right_when_memory_is_full(monkeypatch):
    monkeypatch.setattr(tokens, "KNOWN_WORDS", 50)
    monkeypatch.setattr(tokens, "KNOWN_PIECES", 50)
    encoder, texts = TextEncoder(tokenizer_path("byte_bpe_50k.json")), [f"word{i} Other{i}, x" for i in range(300)]
    for lo in range(0, 300, 10):
        assert encoder.encode(texts[lo : lo + 10]) == encoder.encode_whole(texts[lo : lo + 10])
    assert len(encoder.words) < 200 and len(encoder.pieces) < 200


def test_packing_holds_every_id_once(documents, nothing):
    rows = documents.collect()
    path = tokenizer_path("word_bpe_49k.json")
    pieces = packing.pack_documents(documents, path, end_id=1, size=64, open_windows=4, most_padding=3).collect()
    found, sequences = {}, {}
    for p in pieces:
        assert p.length == len(p.ids) // 4
        found.setdefault(p.doc_id, []).append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    expected = {}
    for row, ids in zip(rows, whole_ids("word_bpe_49k.json", [r.text for r in rows], 1), strict=True):
        expected.setdefault(row.doc_id, []).extend(ids)
    assert {k: sorted(i for _, ids in v for i in ids) for k, v in found.items()} == {k: sorted(v) for k, v in expected.items()}
    assert [i for _, ids in sorted(found[43]) for i in ids] == expected[43]
    for parts in sequences.values():
        parts.sort()
        length = sum(n for _, n in parts)
        assert [o for o, _ in parts] == np.cumsum([0, *[n for _, n in parts[:-1]]]).tolist()
        assert 61 <= length <= 64 or length & (length - 1) == 0
    assert packing.pack_documents(nothing, path, end_id=1).collect() == []


def test_token_files_give_back_every_document(documents, nothing, tmp_dir):
    path = tokenizer_path("byte_bpe_50k.json")
    files = token_files.write_token_files(documents, f"{tmp_dir}/a", path, end_id=2)
    found = sorted(token_files.read_token_files(files, f"{tmp_dir}/a").collect(), key=lambda r: r.start)
    rows = sorted(documents.collect(), key=lambda r: (r.doc_id is not None, r.doc_id, r.text or ""))
    assert [r.doc_id for r in found] == [r.doc_id for r in rows]
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in found] == whole_ids("byte_bpe_50k.json", [r.text for r in rows], 2)
    assert [r.start for r in found] == np.cumsum([0, *[r.n_tokens for r in found[:-1]]]).tolist()
    store, _ = token_files.open_folder(f"{tmp_dir}/a")
    name = files.first().path
    file = token_files.TokenFile(store, name)
    entry, ids = next(file.read(file.entries[-1:]))
    assert zlib.crc32(ids) == entry["crc32"]
    with open(name, "r+b") as f:
        f.seek(int(entry["position"]) + int(entry["size"]) // 2)
        f.write(b"\x00\xff\x00")
    with pytest.raises(Exception):
        list(token_files.TokenFile(store, name).read())
    empty = token_files.write_token_files(nothing, f"{tmp_dir}/b", path, end_id=2)
    assert token_files.read_token_files(empty, f"{tmp_dir}/b").collect() == []


def test_mix_meets_its_targets(documents, nothing):
    plan = mixing.mix_sources(documents).collect()
    assert len(plan) == documents.count()
    taken, target, own = {}, {}, {}
    for r in plan:
        words = len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        assert r["size"] == words and 0 <= r.taken <= 3 * words
        assert len(r.positions) == (-(-r.taken // words) if words else 0) and all(0 <= p <= 1 for p in r.positions)
        taken[r.source] = taken.get(r.source, 0) + r.taken
        own[r.source] = own.get(r.source, 0) + words
        target[r.source] = r.target
    order = sorted(own, key=lambda s: (s is None, s))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    # The split by its definition: sources above three times their size stop there and the rest is shared again.
    expected, free, rest = {}, dict(weights), float(sum(own.values()))
    while free:
        share = {s: rest * w / sum(free.values()) for s, w in free.items()}
        full = [s for s in free if share[s] > 3 * own[s]]
        for s in full or free:
            expected[s] = 3.0 * own[s] if full else share[s]
        if not full:
            break
        rest -= sum(expected[s] for s in full)
        free = {s: w for s, w in free.items() if s not in full}
    assert target == pytest.approx(expected)
    assert all(abs(taken[s] - target[s]) <= 1 for s in own)
    assert sorted(map(str, mixing.mix_sources(documents).collect())) == sorted(map(str, plan))
    ordered = mixing.in_training_order(mixing.mix_sources(documents.drop("size")))
    assert ordered.columns == ["doc_id", "text", "lang", "source"]
    assert ordered.count() == sum(len(r.positions) for r in plan)
    assert mixing.mix_sources(nothing).collect() == []


def test_anchors_follow_their_words(spark, prose):
    df = spark.createDataFrame([(prose(300, 1), "new words in front " + prose(300, 1))], "a string, b string")
    a, b = df.select(fingerprints.anchors(F.col("a")), fingerprints.anchors(F.col("b"))).first()
    assert {(x.position + 4, x.hash) for x in a} <= {(x.position, x.hash) for x in b}


def test_every_text_with_words_has_an_anchor(spark, prose):
    texts = [(prose(n, seed),) for n in range(1, 9) for seed in range(25)]
    found = spark.createDataFrame([*texts, ("",), (" \n",)], "text string").select("text", fingerprints.digest(fingerprints.anchors(F.col("text"))).alias("fingerprint"))
    assert all((r.fingerprint != "") == bool(r.text.strip()) for r in found.collect())


def in_order(a, b):
    """Share of anchors in common by the textbook table of longest common subsequences."""
    a, b = (list(dict.fromkeys(x.hash for x in anchors)) for anchors in (a, b))
    best = [0] * (len(b) + 1)
    for x in a:
        row = [0]
        for j, y in enumerate(b):
            row.append(best[j] + 1 if x == y else max(row[j], best[j + 1]))
        best = row
    return best[-1] / (len(a) + len(b) - best[-1]) if a or b else 1.0


def test_likeness_matches_anchors_in_order(spark, prose):
    parts = [prose(60, seed) for seed in range(6)]
    text = " ".join(parts)
    pairs = [(text, text), (text, " ".join(reversed(parts))), (text, " ".join(parts[k] for k in (2, 0, 1, 5, 3, 3, 4))), ("", ""), ("", text)]
    # A passage of 60 words that two long texts share.
    pairs += [(prose(1500, 11) + " " + parts[0], parts[0] + " " + prose(1500, 12))]
    left, right = (fingerprints.anchors(F.col(c)) for c in "ab")
    found = spark.createDataFrame(pairs, "a string, b string").select(left.alias("a"), right.alias("b")).withColumn("near", fingerprints.likeness(F.col("a"), F.col("b")))
    rows = found.collect()
    assert [r.near for r in rows] == pytest.approx([in_order(r.a, r.b) for r in rows])
    assert rows[0].near == 1 and rows[1].near < 0.2 and rows[-1].near > 0


def test_fingerprints_tell_edits_from_other_texts(documents, nothing):
    rows = {r.doc_id: r for r in fingerprints.edited_fingerprints(documents).collect()}
    texts = sorted(((r.doc_id, r.text or "") for r in documents.collect() if r.doc_id not in (None, 5)), reverse=True)
    assert rows[43].near_edited > 0.3 and rows[43].near_next == 0
    assert rows[40].fingerprint == rows[41].fingerprint == "" and rows[41].near_next == 1
    import hashlib

    following = dict(zip([d for d, _ in texts], texts[1:], strict=False))
    for doc_id, text in texts:
        if doc_id in following and doc_id not in (6, 0):
            moved = len(text) // 3
            edited = text[: len(text) - moved] + following[doc_id][1][:moved]
            assert rows[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert fingerprints.edited_fingerprints(nothing).collect() == []


def test_neighbours_reach_recall(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((600, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0]), (None, [1.0] * 16), (5, rows[5][1]), (904, [None] * 16)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("rank", F.lit("clash"))
    found = neighbours.nearest_neighbours(df, df.where("vec_id % 20 = 0"), shard_rows=200, query_rows=20).collect()
    hits = 0
    for q in range(0, 600, 20):
        scores = vectors @ vectors[q]
        best = [i for i in np.argsort(-scores) if i != q][:20]
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 21)) and len({r.vec_id for r in own}) == 20
        assert [r.score for r in own] == pytest.approx([scores[r.vec_id] for r in own])
        hits += len(set(best) & {r.vec_id for r in own})
    assert len(found) == 600 and hits / 600 >= 0.9
    assert neighbours.nearest_neighbours(df.limit(0), df).collect() == []


# Made-up pages.
SHOP = '<html><body><div class="top">{nav}</div><div>Acme Shop since 1990</div><div><h2>{title}</h2><p>{text}</p></div><div>Call 555</div>'


def test_page_text(spark):
    article = "<nav>Menu</nav><article><h1>A &amp; B</h1><p>one\n two<br>three<p>four <b>five</b><aside>ad</aside><div class='comments'>hey</div></article><footer>x</footer>"
    rows = [(1, "http://a.test/1", article), (2, "http://a.test/2", None), (3, None, ""), (4, "http://a.test/3", "plain  text")]
    rows += [(10 + i, f"http://shop.test/{i}", SHOP.format(nav="Home", title=f"Title {i}", text=f"Story number {i}")) for i in range(4)]
    found = {r.page_id: r for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1].text == "A & B\n\none two three\n\nfour five" and found[1].n_chars == len(found[1].text)
    assert found[2].text == found[3].text == "" and found[4].text == "plain text"
    assert [found[10 + i].text for i in range(4)] == [f"Title {i}\n\nStory number {i}" for i in range(4)]
    assert html_text.main_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


def test_license_labels(spark, nothing):
    rows = [
        (1, "See CC-BY, or the GNU Lesser General Public License, version 3. All rights\nreserved cc by"),
        (2, "ccby reallrights all right reserved"),
        (3, None),
        (4, "SPDX-License-Identifier: Apache-2.0"),
    ]
    found = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[1].n_base, found[1].first_word, found[1].last_word) == (4, 1, 15)
    assert found[1].base_labels == "cc-by,gpl,reserved" and found[1].labels == "cc-by,gpl,lgpl-3.0,reserved"
    assert (found[2].n_words, found[2].n_base, found[2].first_word, found[2].labels) == (5, 0, None, "")
    assert found[3].n_words == 0 and found[4].labels == "apache-2.0" and found[4].score == 0.9
    assert len(licenses.rules()[0]) > 200
    assert licenses.scan_licenses(nothing).collect() == []


# Label and standard wording of every license and statement.
WORDINGS = """
apache-1.1 | The Apache Software License, Version 1.1
apache-2.0 | Licensed under the Apache License, Version 2.0
mit | The MIT License
mit-0 | MIT No Attribution
x11 | X11 License
isc | ISC License
bsd-2-clause | BSD 2-Clause "Simplified" License
bsd-3-clause | BSD 3-Clause "New" or "Revised" License
bsd-4-clause | BSD 4-Clause "Original" or "Old" License
0bsd | BSD Zero Clause License
gpl-1.0 | GNU General Public License, version 1
gpl-2.0 | GNU GENERAL PUBLIC LICENSE Version 2, June 1991
gpl-3.0 | GNU General Public License v3
lgpl-2.0 | GNU Library General Public License v2
lgpl-2.1 | GNU Lesser General Public License v2.1
lgpl-3.0 | GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007
agpl-3.0 | GNU Affero General Public License v3.0
gfdl-1.3 | GNU Free Documentation License v1.3
mpl-1.1 | Mozilla Public License Version 1.1
mpl-2.0 | Mozilla Public License, v. 2.0
epl-1.0 | Eclipse Public License - v 1.0
epl-2.0 | Eclipse Public License v2.0
cddl-1.0 | Common Development and Distribution License 1.0
cpl-1.0 | Common Public License Version 1.0
eupl-1.2 | European Union Public Licence v. 1.2
bsl-1.0 | Boost Software License - Version 1.0
busl-1.1 | Business Source License 1.1
sspl-1.0 | Server Side Public License
elastic-2.0 | Elastic License 2.0
unlicense | The Unlicense
wtfpl | Do What The F*ck You Want To Public License
zlib | zlib License
libpng | libpng License
openssl | OpenSSL License
python-2.0 | Python Software Foundation License Version 2
php-3.01 | The PHP License, version 3.01
ruby | Ruby License
artistic-1.0 | Artistic License 1.0
artistic-2.0 | The Artistic License 2.0
afl-3.0 | Academic Free License ("AFL") v. 3.0
osl-3.0 | Open Software License v. 3.0
ms-pl | Microsoft Public License (Ms-PL)
ms-rl | Microsoft Reciprocal License (Ms-RL)
apsl-2.0 | Apple Public Source License 2.0
ncsa | University of Illinois/NCSA Open Source License
postgresql | PostgreSQL License
upl-1.0 | The Universal Permissive License (UPL), Version 1.0
blueoak-1.0.0 | Blue Oak Model License 1.0.0
mulanpsl-2.0 | Mulan Permissive Software License, Version 2
cecill-2.1 | CeCILL Free Software License Agreement v2.1
ofl-1.1 | SIL Open Font License 1.1
vim | Vim License
json | JSON License
beerware | Beerware License
odbl-1.0 | Open Data Commons Open Database License v1.0
odc-by-1.0 | Open Data Commons Attribution License v1.0
pddl-1.0 | Open Data Commons Public Domain Dedication and License 1.0
cdla-permissive-2.0 | Community Data License Agreement – Permissive – Version 2.0
cc0-1.0 | CC0 1.0 Universal
cc0-1.0 | Creative Commons Zero v1.0 Universal
cc-by-4.0 | Creative Commons Attribution 4.0 International
cc-by-3.0 | Creative Commons Attribution 3.0 Unported
cc-by-sa-4.0 | Creative Commons Attribution-ShareAlike 4.0 International
cc-by-sa-3.0 | Creative Commons Attribution-ShareAlike 3.0 Unported
cc-by-nc-4.0 | Creative Commons Attribution-NonCommercial 4.0 International
cc-by-nc-sa-4.0 | Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International
cc-by-nd-4.0 | Creative Commons Attribution-NoDerivatives 4.0 International
cc-by-nc-nd-4.0 | Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International
openrail | CreativeML OpenRAIL-M license
mit | Permission is hereby granted, free of charge, to any person obtaining a copy of this software
isc | Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted
bsd | Redistribution and use in source and binary forms, with or without modification, are permitted
no-warranty | THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND
public-domain | This is free and unencumbered software released into the public domain.
copyright | Copyright (c) 2020 A. Author
proprietary | Proprietary and confidential
proprietary | This text may not be copied or passed on without permission
non-commercial | for non-commercial use only
gpl-or-later | either version 3 of the License, or (at your option) any later version.
gpl-or-later | either version 2.1 of the License, or (at your option) any later version.
""".strip()


@pytest.mark.parametrize("space", [" ", "\n", "\r\n  "])
def test_every_license_is_found_by_its_standard_wording(space):
    rules, automaton = licenses.rules()
    assert all(rule.keyword and " " not in rule.keyword for rule in rules)
    missed, labels = [], set()
    for line in WORDINGS.splitlines():
        label, wording = line.split(" | ")
        text = wording.replace(" ", space).lower().encode().decode("latin-1")
        labels.add(label)
        if label not in {d.label for d in licenses.detect(text, {k for _, k in automaton.iter(text)})}:
            missed.append(line)
    assert missed == [] and labels == {rule.label for rule in rules}


def test_held_out_quality_and_language(spark, nothing, documents):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    scored = quality.document_quality(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in scored]) > 0.9
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, folder).where("held_out").join(truth, "doc_id").collect()
    assert np.mean([r.lang_pred == r.lang for r in found]) > 0.95
    network = language.fit_languages(documents)
    odd = {r.doc_id: r.found for r in documents.select("doc_id", language.language_of(F.col("text"), network).alias("found")).collect()}
    assert odd[40].lang_pred == odd[41].lang_pred == odd[42].lang_pred == "und" and odd[43].lang_pred == "en"
    assert language.fit_languages(nothing) is None
    model = quality.fit_quality(nothing, labels)
    assert all(0 <= r[0] <= 1 for r in documents.select(quality.quality_score(F.col("text"), model)).collect())
