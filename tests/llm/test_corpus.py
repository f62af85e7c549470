"""Corpus operators against brute force, exact round trips and held-out accuracy, on small rows made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import io
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from touchledger.llm import fingerprints, idcoder, language, mixing, near_dedup, neighbours, pieces, quality, tokenfiles, url_rules, warc
from touchledger.llm.hilbert import hilbert_keys

DOCS = "doc_id long, text string, lang string, source string, component_id string"
SYLLABLES = {"aa": ["tha", "ing", "er", "wo", "ndle"], "bb": ["ción", "os", "ña", "que", "rra"]}


def _text(rnd: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rnd.choice(SYLLABLES[lang]) for _ in range(rnd.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(3)
    out = [(i, _text(rnd, "aa" if i % 3 else "bb", rnd.choice([5, 40, 120])), "aa" if i % 3 else "bb", f"s{i % 4}", "x") for i in range(60)]
    long = _text(rnd, "aa", 200).split(" ")
    for i in range(60, 90):  # near copies, some too far apart to be linked
        changed = list(long)
        for _ in range(rnd.randint(0, 14)):
            changed[rnd.randrange(200)] = "changed" + str(i)
        out.append((i, " ".join(changed), "aa", None, None))
    odd = [None, "", " \t\n", "one", "one two", "one two", "ONE two", "😀 \x00 ﬁ", "..." * 50, "w" * 5000]
    return out + [(90 + i, t, None, "s1", None) for i, t in enumerate(odd)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def _groups(rows, size, percent):
    sets = {}
    for i, text, *_ in rows:
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_equal_brute_force(docs, rows, size, percent):
    got = near_dedup.near_duplicates(docs, size, percent).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == _groups(rows, size, percent)


def test_near_duplicates_of_nothing(nothing):
    assert near_dedup.near_duplicates(nothing).collect() == []


def test_fingerprints_follow_likeness(docs, rows):
    got = {r.doc_id: r for r in fingerprints.compare_edited(docs).collect()}
    order = sorted((r[0] for r in rows), reverse=True)
    texts = {r[0]: r[1] or "" for r in rows}
    for i, after in zip(order, order[1:] + order[:1], strict=True):
        cut = len(texts[i]) // 3
        edited = texts[i][: len(texts[i]) - cut] + texts[after][:cut]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(texts[i]), hashlib.sha256(edited.encode()).hexdigest())
    assert got[94].fingerprint == got[95].fingerprint == got[96].fingerprint != got[93].fingerprint
    assert got[91].fingerprint == ""
    long_ones = [got[i] for i in range(60, 90)]
    assert np.mean([r.near_edited for r in long_ones]) > 0.5


def test_fingerprint_collisions_estimate_generalised_jaccard(spark):
    a, b = {"x": 4, "y": 1, "z": 2}, {"x": 2, "y": 3, "w": 1}
    texts = spark.createDataFrame(
        [(n * 2 + k, " ".join(f"{w}{n}" for w, c in side.items() for _ in range(c))) for n in range(200) for k, side in enumerate((a, b))], "doc_id long, text string"
    )
    codes = {r.doc_id: r.codes for r in fingerprints.sample_words(texts, ["doc_id"], "text").collect()}
    share = np.mean([np.mean(np.array(codes[2 * n]) == np.array(codes[2 * n + 1])) for n in range(200)])
    assert abs(share - 3 / 10) < 0.03


def test_blocks_of_ids_come_back():
    rng = np.random.default_rng(1)
    ids = rng.integers(0, 50000, (5, 700))
    ids[1] = np.tile(ids[1, :7], 100)
    lengths = np.array([700, 700, 1, 350, 699])
    tables = idcoder.Tables.count(ids, lengths, 16)
    blocks = idcoder.encode_blocks(ids, lengths, tables)
    back = idcoder.decode_blocks(blocks, lengths, idcoder.Tables.from_bytes(tables.to_bytes()))
    assert all((back[i, :n] == ids[i, :n]).all() for i, n in enumerate(lengths))
    assert len(blocks[1]) < len(blocks[0]) / 5


def test_ids_that_follow_each_other_take_less_room_than_with_zlib():
    rng = np.random.default_rng(2)
    follow, ids = rng.integers(0, 2000, (2000, 6)), [0]
    for pick in rng.integers(0, 6, 60 * idcoder.BLOCK - 1):
        ids.append(int(follow[ids[-1], pick]))
    out = io.BytesIO()
    tokenfiles.write_section(out, np.array(ids), 16)
    rows = np.array(ids, dtype="<u2").reshape(-1, idcoder.BLOCK)
    assert len(out.getvalue()) < sum(len(zlib.compress(row.tobytes(), 9)) for row in rows)


@pytest.mark.parametrize("ids", [[7], [65535] * 3000, list(range(65536))])
def test_sections_of_one_repeated_or_all_ids(ids):
    out = io.BytesIO()
    tokenfiles.write_section(out, np.array(ids), 16)
    data = tokenfiles.MAGIC + bytes([16]) + out.getvalue() + bytes(12)
    assert np.concatenate(list(tokenfiles.read_ids(io.BytesIO(data)))).tolist() == ids


def test_damaged_blocks_are_noticed():
    out = io.BytesIO()
    tokenfiles.write_section(out, np.arange(500), 16)
    data = bytearray(tokenfiles.MAGIC + bytes([16]) + out.getvalue() + bytes(12))
    assert np.concatenate(list(tokenfiles.read_ids(io.BytesIO(data)))).tolist() == list(range(500))
    for place in (40, len(data) - 60):  # in the tables, in the last block
        damaged = data.copy()
        damaged[place] ^= 1
        with pytest.raises(ValueError, match="damaged"):
            list(tokenfiles.read_ids(io.BytesIO(damaged)))


def test_token_files_hold_the_tokenizers_ids(docs, rows, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, start, expected = Tokenizer.from_file(path), 0, {}
    for i, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected[i] = (start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()))
        start += len(ids)
    assert {r[0]: tuple(r[1:]) for r in tokenfiles.tokenize_to_files(docs, path).collect()} == expected
    assert tokenfiles.tokenize_to_files(nothing, path).collect() == []


def test_words_with_the_same_parts_are_tokenized_once(monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, words, handed = Tokenizer.from_file(path), tokenfiles.WordTokenizer(path), []
    monkeypatch.setattr(words, "_each", lambda texts, each=words._each: handed.extend(texts) or each(texts))
    rnd = random.Random(5)
    stems = ["Straße", "ÉCOLE", "they", "LL", "s", "Re", "7", "42"]
    marks = ["", "'", ".", ",'", "''", "-", "...", "!{", "~"]
    texts = [" ".join("".join(rnd.choice(stems) + rnd.choice(marks) for _ in range(3)) for _ in range(40)) for _ in range(200)]
    odd = ["e\u0301a É\u0301 <|endoftext|> a<|endoftext|>b x|y µ² ½a a\u00a0b ×÷ İI ΑΣ", "", None]
    ids, sizes = words.encode(pa.array(texts), 1)
    assert sum(map(len, handed)) < sum(map(len, texts)) / 20
    more, more_sizes = words.encode(pa.array(odd), 1)
    expected = [[*library.encode(text or "", add_special_tokens=False).ids, 1] for text in texts + odd]
    assert [*ids, *more] == [i for own in expected for i in own]
    assert [*sizes, *more_sizes] == [len(own) for own in expected]


def test_plain_parts_of_words_go_straight_to_the_model(monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    words, handed = tokenfiles.WordTokenizer(path), []
    monkeypatch.setattr(words, "_each", lambda texts, each=words._each: handed.extend(texts) or each(texts))
    text = "They're at Straße 42, ÉCOLE!"
    ids, _ = words.encode(pa.array([text]), 1)
    assert [*ids] == [*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, 1]
    assert handed == ["\n"]


def test_words_with_bars_and_files_of_several_sections(spark, monkeypatch):
    from tokenizers import Tokenizer

    for name, value in (("SECTION", 2 * idcoder.BLOCK), ("FILE_IDS", 5000), ("RUN_BYTES", 4000), ("REMEMBERED", 50)):
        monkeypatch.setattr(tokenfiles, name, value)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = [f"a|b | {'|' * (i % 5)} Wort{i}. it's\u00a0{i}\x00{i} \u2028É́" * (i % 9) for i in range(400)]
    read = tokenfiles.tokenize_to_files(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), path)
    start = 0
    for row, text in zip(read.orderBy("doc_id").collect(), texts, strict=True):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()))
        start += len(ids)


def test_languages_of_held_out_documents(docs, rows, nothing):
    got = {r.doc_id: r for r in language.identify_languages(docs).collect()}
    known = [r for r in rows if r[2] and got[r[0]].held_out]
    assert known and all(got[r[0]].lang_pred == r[2] for r in known)
    assert [got[i].lang_pred for i in (90, 91, 92, 98)] == ["und"] * 4
    assert all(got[i].held_out == (zlib.crc32(str(i).encode()) % 5 == 0) and 0 <= got[i].score <= 1 for i in got)
    assert language.identify_languages(nothing).collect() == []


def test_every_language_is_learned(spark):
    # Made-up languages of one syllable set each.
    rnd, sets = random.Random(5), {"aa": "ba be", "bb": "ki ko", "cc": "lu ly", "dd": "mo ma", "ee": "tse tso"}
    made = [(i, " ".join(rnd.choices(sets[lang].split(), k=12)), lang) for i, lang in enumerate(sorted(sets) * 20)]
    model = language.fit_languages(spark.createDataFrame(made, "doc_id long, text string, lang string"))
    assert all(model.predict(text)[0] == lang for _, text, lang in made)


@pytest.mark.parametrize(("parts", "copies", "block"), [({"a": 5, "b": 3, "c": 1, None: 11}, 20, 1), ({"half": 600} | {f"small{i}": 1 for i in range(600)}, 6, 2)])
def test_mixing_keeps_every_source_within_one_block(spark, parts, copies, block):
    made = [(i, s) for i, s in enumerate(s for s, p in parts.items() for _ in range(copies * p))]
    seen, total = dict.fromkeys(parts, 0), sum(parts.values())
    for at, r in enumerate(mixing.mix_sources(spark.createDataFrame(made, "doc_id long, source string"), parts, block=block).collect(), 1):
        seen[r.source] += 1
        if at % block == 0:
            assert all(abs(n - at * parts[s] / total) < block for s, n in seen.items())
    assert seen == {s: copies * p for s, p in parts.items()}


def test_sources_without_a_part_of_their_own_share_one(spark, monkeypatch):
    monkeypatch.setattr(mixing, "PARTS", 20)
    sources = ["large"] * 400 + [f"small{i % 100}" for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(sources)), "doc_id long, source string").withColumn("group", F.lit("kept"))
    got = mixing.mix_sources(docs, {"large": 100}).collect()
    assert sorted(r.doc_id for r in got) == list(range(800)) and {r.group for r in got} == {"kept"}
    for at in range(1, 801):
        assert abs(sum(r.source == "large" for r in got[:at]) - at / 2) < 1


def test_many_small_sources_have_weights_of_their_own(spark):
    sources = [f"large{i % 7}" for i in range(700)] + [f"small{i}" for i in range(300)]
    got = mixing.mixed_documents(spark.createDataFrame(list(enumerate(sources)), "doc_id long, source string")).collect()
    small = [r.source.startswith("small") for r in got]
    # A source of one document weighs 1, one of a hundred weighs 10: the small ones are 300 of the first 370.
    assert sum(small) == 300 and abs(sum(small[:185]) - 150) < 15 and sum(small[:380]) == 300


def test_mixing_keeps_every_document(docs, rows, nothing):
    got = mixing.mix_sources(docs, {"s0": 2, "s1": 1, None: 1}, block=3).collect()
    assert sorted(r.doc_id for r in got) == [r[0] for r in rows]
    places = [(r.mix_round, r.mix_slot, r.mix_place) for r in got]
    assert places == sorted(set(places))
    assert mixing.mixed_documents(nothing).collect() == []


def test_hilbert_neighbours_touch():
    cells = np.array([[a, b, c] for a in range(8) for b in range(8) for c in range(8)])
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_neighbours_against_all_vectors(spark):
    rng = np.random.default_rng(2)
    made = [(i, rng.normal(size=8).tolist()) for i in range(400)]
    made += [(400 + i, made[3][1]) for i in range(30)] + [(500, None), (501, [0.0] * 8), (502, [float("nan")] * 8), (503, [None] * 8), (504, [1.0])]
    got = neighbours.nearest_vectors(spark.createDataFrame(made, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 3).collect()
    ids, vectors = np.arange(430), np.array([v for _, v in made[:430]])
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    found = {}
    for r in got:
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id))
    hits = 0
    for q in range(3, 430, 10):
        near = np.round(vectors @ vectors[q], 12)
        near[q] = -2
        best = ids[np.lexsort((ids, -near))[:5]]
        assert [rank for rank, _ in sorted(found[q])] == [1, 2, 3, 4, 5]
        hits += len(set(best) & {v for _, v in found[q]})
    assert hits / (5 * len(found)) >= 0.9 and len(found) == 43
    assert [v for _, v in sorted(found[3])] == [400, 401, 402, 403, 404]


def test_url_rules_against_plain_matching(spark):
    rules = [url_rules.Rule("block", "net"), url_rules.Rule("allow", "a.net", "/en/"), url_rules.Rule("block", "b.com", "/x"), url_rules.Rule("allow", "org", "")]
    hosts = ["a.net", "www.A.net", "ba.net", "b.com", "c.b.com", "org", "x.org", "", "net.", "com"]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/en/1", "/xy?/en/", "#/en/", "?q")] + [None, "b.com/x", "://", "http://a.net/a://b.com/x"]
    got = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    for r in got:
        rest = r.url.split("://", 1)[1] if r.url and "://" in r.url else ""
        host, path = re.match("([^/?#]*)([^?#]*)", rest).groups()
        fits = [x for x in rules if ("." + host.lower()).endswith("." + x.host) and path.startswith(x.path)]
        best = max(fits, key=lambda x: len(x.key), default=None)
        assert (r.host, r.path, r.rule, r.verdict) == (host.lower(), path, best and best.key, best.verdict if best else "allow")


def test_pieces_equal_the_library_and_decode(docs, rows, nothing):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, library = pieces.Pieces.load(path), SentencePieceProcessor(model_file=path)
    got = pieces.encode_pieces(docs, model).withColumn("back", pieces.decode_pieces(F.col("piece_ids"), model)).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (list(r.piece_ids), r.back or "") == (library.encode(r.text or ""), r.text or "")
    assert pieces.encode_pieces(nothing, model).collect() == []


def test_runs_of_blanks_equal_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    texts = ["a" + " " * n + "of the" for n in (1, 7, 15, 16, 17, 31, 33, 50, 70)]
    got = pieces.encode_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), pieces.Pieces.load(path))
    assert {r.text: r.piece_ids for r in got.collect()} == {t: library.encode(t) for t in texts}


def test_texts_are_read_only_with_the_result(spark):
    unread = spark.range(1).select(F.raise_error(F.lit("read too early")).cast("string").alias("text"))
    assert pieces.encode_pieces(unread, _pieces()).columns == ["text", "piece_ids"]


def test_words_of_any_length_are_merged_best_piece_first(spark):
    # A piece may score better than its parts, two may score the same, and "c", "é" and "😀" are no pieces themselves.
    scored = {"▁": -9.0, "a": -8.0, "b": -8.5, "ab": -3.0, "ba": -3.0, "aba": -1.0, "▁a": -4.0, "bc": -5.0, "abbc": -2.0}
    model = pieces.Pieces({p: (300 + i, score) for i, (p, score) in enumerate(scored.items())}, 0)

    def merged(word):
        parts = list(word)
        while ways := [(-scored[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in scored]:
            i = min(ways)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [i for p in parts for i in ([model.scored[p][0]] if p in scored else p.encode())]

    rnd = random.Random(4)
    words = {"▁" * rnd.randint(1, 3) + "".join(rnd.choices("ababcé😀", k=rnd.randint(0, 9) ** 2)) for _ in range(300)}
    got = pieces.encode_words(spark.createDataFrame([(w,) for w in words], "word string"), model).collect()
    assert {r.word: r.ids for r in got} == {w: merged(w) for w in words}


def test_unigram_path_has_the_highest_score(spark):
    model = pieces.Pieces({"▁": (300, -3.0), "a": (301, -2.0), "b": (302, -2.5), "ab": (303, -3.0), "ba": (304, -2.1), "▁a": (305, -4.0), "aba": (306, -6.0)}, 0, merging=False)

    def best(word):
        ways = [(0.0, [])]
        for end in range(1, len(word) + 1):
            ways.append(max((ways[b][0] + model.scored[word[b:end]][1], ways[b][1] + [model.scored[word[b:end]][0]]) for b in range(end) if word[b:end] in model.scored))
        return ways[-1][1]

    words = ["▁", "▁a", "▁ab", "▁aba", "▁abab", "▁bbaab", "▁babaabba"]
    got = pieces.encode_words(spark.createDataFrame([(w,) for w in words], "word string"), model).collect()
    assert {r.word: r.ids for r in got} == {w: best(w) for w in words}


def test_archives_hold_every_page(spark):
    same = "é" * 600
    made = [(1, "http://a/", "x"), (2, None, "x"), (3, "u", same), (4, "u v\r\n", same), (9, "u", same), (5, "u", None), (6, "u", "\r\n\r\nWARC/1.1\r\n\r\n" * 80)]
    pages = spark.createDataFrame(made, "page_id long, url string, html string")
    got = {r.page_id: tuple(r[1:]) for r in warc.archive_pages(pages).collect()}
    for page, _, html in made:
        payload = (html or "").encode()
        other = 9 if page in (3, 4) else None
        assert got[page] == (len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if other else "response", other)


def test_an_id_with_two_payloads_keeps_both(spark):
    same = "é" * 600
    pages = spark.createDataFrame([(1, "u", same), (1, "u", "its own"), (1, "u", "x" * 2000), (7, "u", same)], "page_id long, url string, html string")
    got = sorted((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in warc.archive_pages(pages).collect())
    assert got == [(1, 7, "response", None), (1, 1200, "revisit", 7), (1, 2000, "response", None), (7, 1200, "response", None)]


def test_every_record_becomes_a_member_of_its_own():
    records = [warc.record_bytes(i, "http://a/", b"x" * i * 999, None, "2024-01-01T00:00:00Z") for i in range(4)]
    target, index = io.BytesIO(), io.BytesIO()
    assert warc.normalise(io.BytesIO(gzip.compress(b"".join(records))), target, index) == 4
    for line, record in zip(index.getvalue().decode().splitlines(), records, strict=True):
        offset, size, _ = line.split(" ")
        assert zlib.decompress(target.getvalue()[int(offset) : int(offset) + int(size)], 31) == record


def test_quality_tells_held_out_documents_apart(spark, docs, nothing):
    rnd = random.Random(9)
    made = [(i, _text(rnd, "aa", 60) if i % 3 else "| " + " | ".join(["BUY!!"] * 50), "s", "a") for i in range(300)]
    all_docs = spark.createDataFrame(made, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)], "doc_id long, quality int")
    got = quality.score_documents(all_docs, labels, F.col("source"), F.col("lang")).collect()
    assert all((r.quality >= 0.5) == (r.doc_id % 3 > 0) for r in got) and len(got) == 300
    assert quality.score_documents(docs, labels.limit(0), F.col("source"), F.col("lang")).count() == 100
    assert quality.score_documents(nothing, labels, F.col("source"), F.col("lang")).collect() == []


def test_helper_columns_leave_columns_of_the_same_name_alone(spark, monkeypatch):
    made = [(i, "Ein kleiner Satz über nichts" if i % 2 else "a little sentence on nothing", "de" if i % 2 else "en", 1, 2, 3) for i in range(80)]
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string, found int, Chunk int, name int")
    kept = language.in_known_language(docs)
    coded = pieces.encode_pieces(mixing.mix_sources(kept.withColumn("source", F.lit("s"))), _pieces())
    assert {(r.found, r.Chunk, r.name) for r in coded.collect()} == {(1, 2, 3)}


def _pieces():
    return pieces.Pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
