"""Corpus operators against brute force, round trips and hand-made odd rows."""

import hashlib
import os
import random
import re
from itertools import product

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Tokenizer

from feedlens.operators.components import connected_components
from feedlens.llm import piece_codec
from feedlens.llm.hamming_search import nearest_codes
from feedlens.llm.html_text import extract_text, main_text
from feedlens.llm.jaccard_join import block_meetings, near_duplicate_groups
from feedlens.llm.license_scan import scan_licenses
from feedlens.llm.mixing import capped_targets, mix_sources, sainte_lague
from feedlens.llm.piece_codec import PieceCodec, decode_documents, encode_documents
from feedlens.llm.projection_forest import nearest_vectors
from feedlens.llm.repeats import remove_repeats, without_repeats
from feedlens.llm.suffix_array import suffix_array
from feedlens.llm.token_counts import count_tokens
from feedlens.llm.toxicity import ToxicLexicon, learn_lexicon, score_toxicity

SCHEMA = "doc_id long, text string, source string, ids string, component string"
WORDS = "river stone cloud amber field north candle winter paper silver orchard lantern".split()


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, shared passages, and empty, NULL, short and odd ones."""
    rng = random.Random(5)
    texts = [prose(rng, rng.choice([3, 30, 120, 400])) for _ in range(40)]
    passage = prose(rng, 40)
    for i in range(0, 20, 2):
        words = texts[i].split()
        words[len(words) // 2] = "changed"
        texts += [" ".join(words), texts[i], f"{texts[i + 1]} {passage} {texts[i + 2]}"]
    texts += [None, "", "  ", "one", "One", "a\x1cb c", "ΑΣ é İ <|endoftext|>x", "ab" * 400, "ab" * 300, "\x00" * 150,
              "日本語のテキスト " * 30]
    rng.shuffle(texts)
    return [(i * 3, t, [None, "a", "b", "c"][i % 4], "other", "other") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_suffix_array_sorts_suffixes():
    rng = np.random.default_rng(3)
    for _ in range(500):
        s = rng.integers(0, rng.integers(1, 5), rng.integers(0, 15))
        assert suffix_array(s).tolist() == sorted(range(len(s)), key=lambda i, s=s: list(s[i:]))


def test_repeats_against_brute_force(docs, rows, no_docs):
    seen, want = set(), {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - 99):
            if data[s:s + 100] in seen:
                gone[s:s + 100] = b"\1" * 100
            seen.add(data[s:s + 100])
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        want[doc_id] = (len(data), sum(gone), (b"\0" + gone).count(b"\0\1"), hashlib.sha256(kept).digest())
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).digest())
           for r in remove_repeats(docs).collect()}
    assert got == want
    assert remove_repeats(no_docs).count() == 0
    assert without_repeats(docs).columns == docs.columns


def groups_by_brute_force(rows):
    sets = {}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_near_duplicates_against_brute_force(docs, rows, no_docs):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert got == groups_by_brute_force(rows)
    assert near_duplicate_groups(no_docs).count() == 0


def test_near_duplicates_in_a_region_of_many_apart(spark):
    """Made-up pages of one template: most are just too different to link."""
    rng = random.Random(8)
    template = prose(rng, 200)
    rows = [(i, f"{template} {prose(rng, rng.randrange(20, 60))}") for i in range(90)]
    rows += [(100 + i, rows[i][1] + " " + prose(rng, 12)) for i in range(0, 90, 4)]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), most=20).collect()
    want = groups_by_brute_force(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert len({g for _, g in want.values()}) > 20


def test_documents_apart_meet_in_parts_of_bounded_size(spark):
    rows = [(1, 0, i, 10, i % 4 > 0, i % 4) for i in range(1, 400)]
    frame = spark.createDataFrame(rows, "pivot long, head long, doc_id long, size long, apart boolean, band long")
    parts = {}
    for r in block_meetings(frame, 40).collect():
        parts.setdefault(r.part, []).append(r.doc_id)
    assert all(0 in p and len(p) == len(set(p)) <= 80 for p in parts.values())
    met = {(a, b) for p in parts.values() for a in p for b in p}
    assert all((a, b) in met for a in range(1, 400) for b in range(1, 400)
               if (a % 4 or b % 4) and abs(a % 4 - b % 4) <= 1)


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (200, 200)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100, 200: 200}


def test_token_counts_match_the_library(docs, rows, no_docs):
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    want = {r[0]: (len((r[1] or "").encode()), len(library.encode(r[1] or "", add_special_tokens=False)))
            for r in rows}
    for frequent in (0, 50):
        got = count_tokens(docs, tokenizer("word_bpe_49k.json"), frequent).collect()
        assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in got} == want
    assert count_tokens(no_docs, tokenizer("word_bpe_49k.json")).count() == 0


def test_token_counts_leave_the_case_of_special_tokens(spark):
    # Made-up texts: only the exact spelling is a special token.
    texts = ["x <|EndOfText|> y", "A <|endoftext|><|ENDOFTEXT|> B", "Plain Text", "<|endoftext|>"]
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    got = count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), tokenizer("word_bpe_49k.json"))
    assert {r.doc_id: r.n_tokens for r in got.collect()} == {
        i: len(library.encode(t, add_special_tokens=False)) for i, t in enumerate(texts)}


def test_pieces_round_trip_and_match_the_library(docs, rows, no_docs):
    file = tokenizer("piece_bpe_32k.model")
    encoded = encode_documents(docs, file)
    assert encoded.where("NOT restored").count() == 0 and encoded.count() == len(rows)
    assert dict(decode_documents(encoded, file).collect()) == {r[0]: r[1] or "" for r in rows}
    assert encode_documents(no_docs, file).count() == 0
    library = SentencePieceProcessor(model_file=file)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {r[0]: library.encode(r[1] or "") for r in rows}
    with open(file, "rb") as f:
        codec = PieceCodec(f.read())
    rng = random.Random(2)
    parts = ["the", "ing", "a", "b", "  ", " ", "==", "\n", "é", "漢", "☃", "▁", "0", "aaaa", "²", ")."]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 120))) for _ in range(500)]
    texts += ["a" * 5000, "=-" * 3000, "☃" * 3000, " " * 3000]
    for text in texts:
        assert codec.encode(text).tolist() == library.encode(text)
        # In one piece, committed step by step.
        assert list(codec.search("▁" + text.replace(" ", "▁"))) == library.encode(text)


def test_words_that_keep_coming_are_searched_once(monkeypatch):
    monkeypatch.setattr(piece_codec, "_REMEMBERED", 20)
    with open(tokenizer("piece_bpe_32k.model"), "rb") as f:
        codec = PieceCodec(f.read())
    searched, search = [], codec.search
    monkeypatch.setattr(codec, "search", lambda stretch: searched.append(stretch) or search(stretch))
    for first, second in product("abcdefghij", repeat=2):
        codec.encode(f"mountain {first}x{second}")
    assert len(searched) == 101 and len(codec.seen) <= 20


def test_merged_pieces_may_hold_characters_without_a_piece():
    with open(tokenizer("piece_bpe_32k.model"), "rb") as f:
        proto = sentencepiece_model_pb2.ModelProto.FromString(f.read())
    next(p for p in proto.pieces if p.piece == "k").piece = "☃☃"
    library = SentencePieceProcessor(model_proto=proto.SerializeToString())
    codec = PieceCodec(proto.SerializeToString())
    for text in ("thick books kept back", "k kk kkk", "look, a kayak ☃☃"):
        assert codec.encode(text).tolist() == library.encode(text)


def test_scored_pieces_reach_the_highest_sum():
    with open(tokenizer("piece_bpe_32k.model"), "rb") as f:
        proto = sentencepiece_model_pb2.ModelProto.FromString(f.read())
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    for piece in proto.pieces:  # the library adds up scores in single precision, which these would swamp
        piece.score = max(piece.score, -40_000)
    codec = PieceCodec(proto.SerializeToString())
    text = "Weather in the northern mountains changes quickly and without warning"
    assert codec.encode(text).tolist() == SentencePieceProcessor(model_proto=proto.SerializeToString()).encode(text)
    score_of = dict(codec.pieces.values())
    rng = random.Random(3)
    for _ in range(200):
        text = "".join(rng.choices("▁theandring", k=rng.randrange(1, 300)))
        best = [0.0]
        for end in range(1, len(text) + 1):
            best.append(max(best[start] + codec.pieces[text[start:end]][1]
                            for start in range(max(0, end - codec.longest), end) if text[start:end] in codec.pieces))
        assert sum(score_of[i] for i in codec.search(text)) == pytest.approx(best[-1])


def test_mix_comes_near_targets(docs, no_docs):
    assert sainte_lague([53, 24, 23], 7) == [3, 2, 2]
    assert capped_targets([10, 100, 0], [5, 2, 1], 3) == [30, 80, 0]
    rows = mix_sources(docs, block_words=1).join(docs.select("doc_id", "source"), "doc_id").collect()
    for source in {r.source for r in rows}:
        mine = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 5
        assert sum(r.size for r in mine) == mine[0].source_size
    assert all(0 <= r.taken <= 3 * r.size for r in rows)
    assert mix_sources(no_docs).count() == 0


def test_toxicity_folds_and_excuses(docs, spark, no_docs):
    lexicon = ToxicLexicon({"grobnar*": 5.0}, frozenset({"grobnar festival"}), 2.0, -3.0)
    texts = ["such a Gr0bn4r", "grоbnаrish folk", "the grobnar festival", "nothing here", None, ""]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.toxicity >= 0.5 for r in score_toxicity(frame, lexicon).collect()}
    assert got == {0: True, 1: True, 2: False, 3: False, 4: False, 5: False}
    # Made-up labelled texts: an invented stem marks the toxic ones.
    rng = random.Random(1)
    made = [(i, prose(rng, 30) + (f" zurkel{rng.choice(WORDS)}" * 2 if i % 4 == 0 else ""), int(i % 4 == 0))
            for i in range(400)]
    learnt = learn_lexicon(spark.createDataFrame(made, "doc_id long, text string, toxic int"))
    fresh = spark.createDataFrame([(1, "zurkelnew " + prose(rng, 20)), (2, prose(rng, 20))], "doc_id long, text string")
    assert [r.toxicity >= 0.5 for r in score_toxicity(fresh, learnt).orderBy("doc_id").collect()] == [True, False]
    assert score_toxicity(no_docs, learnt).count() == 0


def test_main_text(spark):
    page = ("<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><a href=x>Home</a></nav>"
            "<div class='side-bar sidebar'>aside</div><article><h1>Head</h1><p>First,  a &amp; b\n c<p><b>Bold<br>on</p>"
            "</article><div id=comments><p>reader, said, much</p></div><footer>end</footer>")
    assert main_text(page) == "Head\nFirst, a & b c\nBold on"
    frame = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", ""), (4, "v", "<p a='")],
                                  "page_id long, url string, html string")
    assert [r.n_chars for r in extract_text(frame).orderBy("page_id").collect()][:3] == [27, 0, 0]


def test_main_text_keeps_what_only_resembles_a_menu():
    text = "<p>Long text, with commas, and more words to read, all day long.</p>"
    kept = "Long text, with commas, and more words to read, all day long."
    assert main_text(f'<div style="overflow: hidden" title="a id=menu">{text}</div>') == kept
    assert main_text(f'<div class="content has-sidebar">{text}<div class="wide sidebar">Side</div></div>') == kept
    assert main_text(f'<div>{text}<h2 id="search">Search</h2><div id="search-and-replace"><p>Press F.</p></div>'
                     '<div class="site-footer">End</div><p hidden>No</p></div>') == f"{kept}\nSearch\nPress F."
    assert main_text(f'<form><div class="widget">{text}</div></form><div id="comments">{text * 3}</div>') == kept


def test_main_text_of_an_article_in_many_containers():
    parts = [f"Part {i} of the text, with commas, and enough words to fill a whole line." for i in range(6)]
    menu = "<ul><li><a href=a>Home</a><li><a href=b>About us</a></ul>"
    beside = f"<body>{menu}<h1>Title</h1><div><p>{'<p>'.join(parts)}</div><div><h2>End</h2><p>Bye.</div>{menu}"
    assert main_text(beside) == "\n".join(["Title", *parts, "End", "Bye."])
    rows = "".join(f"<div><div><p>{a}</p><p>{b}</p></div></div>" for a, b in zip(parts[::2], parts[1::2], strict=True))
    assert main_text(f"<div>{menu}</div><div>{rows}</div>") == "\n".join(parts)


def test_nearest_vectors_and_codes(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 8))
    vectors[10:40] = vectors[5]
    made = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8)]
    frame = spark.createDataFrame(made + odd, "vec_id long, embedding array<double>")
    got = nearest_vectors(frame, frame.where("vec_id % 50 = 0"), leaf_rows=40).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = sum(r.vec_id in np.argsort(-np.round(unit @ unit[r.query_id], 12), kind="stable")[:6] for r in got)
    assert len(got) == 30 and hits >= 27

    codes = [int(c) for c in rng.integers(-2**63, 2**63 - 1, 200)]
    codes[50:90] = [codes[0]] * 40
    frame = spark.createDataFrame([*enumerate(codes), (999, None)], "vec_id long, code long")
    rows = nearest_codes(frame, frame.where("vec_id % 20 = 0"), 5, block=70, batch=4).collect()
    for query in range(0, 200, 20):
        want = sorted(((codes[query] ^ c) % 2**64).bit_count() * 1000 + i for i, c in enumerate(codes) if i != query)[:5]
        assert [r.distance * 1000 + r.vec_id for r in sorted(rows, key=lambda r: r.rank) if r.query_id == query] == want


def test_license_notices(spark, no_docs):
    texts = ["Intro é. Released under the MIT License.\nMore", "released, under THE mit license", "under the license", None, ""]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted((r.doc_id, r.license, texts[r.doc_id][r.begin:r.end]) for r in scan_licenses(frame).collect())
    assert got == [(0, "MIT", "Released under the MIT License"), (1, "MIT", "released, under THE mit license")]
    assert scan_licenses(no_docs).count() == 0


@pytest.mark.parametrize(("license", "text"), [
    ("GPL-2.0", "This program is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License version 3"),
    ("LGPL-2.1", "released under the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "under the terms of the GNU Lesser General Public License as published by the Free Software "
                 "Foundation, either version 3 of the License, or (at your option) any later version."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-SA-3.0", "licensed under a Creative Commons Attribution-ShareAlike 3.0 International License"),
    ("MIT", "// SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0. Licensed under the Mozilla Public License, version 2.0"),
    (None, "licensed under the GNU General Public License, version 1"),
    (None, "the shop is licensed under the law of the land, version 2 of the sign")])
def test_licenses_are_told_apart(spark, license, text):
    frame = spark.createDataFrame([(1, f"Some words. {text} More words.")], "doc_id long, text string")
    assert {r.license for r in scan_licenses(frame).collect()} == ({license} if license else set())


def test_near_duplicates_meet_in_small_buckets(spark, monkeypatch):
    from feedlens.llm import jaccard_join

    unpacked = jaccard_join.unpacked

    def few(column, kind):
        values = unpacked(column, kind)
        assert len(values) < 1_000
        return values

    monkeypatch.setattr(jaccard_join, "_BUCKET", 1_000, raising=False)
    monkeypatch.setattr(jaccard_join, "unpacked", few)
    texts = [" ".join(f"w{i % 300}x{j}" for j in range(60 + i // 300)) for i in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = {r.doc_id: r.component_id for r in jaccard_join.near_duplicate_groups(docs).collect()}
    assert groups == {i: i % 300 for i in range(600)}
