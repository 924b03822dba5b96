"""Importance draws, collocations and the token store, each against a plain version of itself."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from corpusflow.llm import collocations, importance, line_frequency, token_store
from corpusflow.llm.hashing import shift_crcs
from corpusflow.llm.vocabularies import bpe, part_table, vocabulary_file
from tests.llm.conftest import prose


def lower(text):
    return re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")


# -- importance ---------------------------------------------------------------------

def test_crcs_of_strings_follow_from_their_parts():
    for count in (0, 1, 63, 64, 65, 4096, 300_000):
        after = bytes(i % 251 for i in range(count))
        moved = shift_crcs(np.array([zlib.crc32(b"before")]), np.array([count]))[0]
        assert moved ^ zlib.crc32(after) == zlib.crc32(b"before" + after)


def expected_draw(docs, target, percent, least):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        runs = [" ".join(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]
        return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]
    found = [(doc_id, *features(text)) for doc_id, text in docs]
    ours = Counter(b for _, _, buckets in found for b in buckets)
    theirs = Counter(b for text in target for b in features(text)[1])
    s, t = sum(ours.values()), sum(theirs.values())
    gain = lambda b: math.floor(1000 * math.log((theirs[b] + 1) * (s + 10_000) / ((ours[b] + 1) * (t + 10_000))))
    rows = []
    for doc_id, words, buckets in found:
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, buckets))
        rows.append((doc_id, words, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + .5) / 2 ** 32)))))
    long = sorted((row for row in rows if row[1] >= least), key=lambda row: (-row[4], -1 if row[0] is None else row[0]))
    ranks = {id(row): i + 1 for i, row in enumerate(long[:len(long) * percent // 100])}
    return Counter((*row, ranks.get(id(row))) for row in rows)


@pytest.mark.parametrize("percent", [0, 30, 100])
def test_importance_draw(spark, odd_docs, percent):
    target = [prose(4, 50), None, "", "Ünïcode TEXT … with, blanks"]
    benchmark = spark.createDataFrame([(i, text) for i, text in enumerate(target)], "item_id long, text string")
    drawn = importance.importance_draw(odd_docs, benchmark, percent=percent)
    assert drawn.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    docs = [(row.doc_id, row.text) for row in odd_docs.collect()]
    assert Counter(map(tuple, drawn.collect())) == expected_draw(docs, target, percent, 20)


def test_importance_of_empty_tables(spark, odd_docs):
    assert importance.importance_draw(odd_docs.limit(0), odd_docs).count() == 0
    assert importance.importance_draw(odd_docs, odd_docs.limit(0)).count() == odd_docs.count()


# -- collocations -------------------------------------------------------------------

def expected_collocations(docs, top, least, percent=80):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            for k in (1, 2, 3, 4):
                counts[lang or "und"].update(tuple(found[i:i + k]) for i in range(len(found) - k + 1))
    out = set()
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {q[i:j] for q, a in candidates.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1)
                 if j - i < len(q) and 100 * a >= percent * f[q[i:j]]}
        rows = []
        for p, a in candidates.items():
            if p not in inner:
                score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        out |= {(lang, i + 1, p.decode(), -a, l, r, words[lang], -score)
                for i, (score, a, p, l, r) in enumerate(sorted(rows)[:top])}
    return out


def phrase_docs():
    """Made-up texts in which some words often stand together, in several languages."""
    pick, rows = random.Random(8), []
    fixed = ["new harbour town", "in the long run", "SILENT letter", "at last", "more or less", "naïve idea", "a b c d e"]
    for i in range(400):
        words = [pick.choice(fixed) if pick.random() < 0.3 else prose(i * 50 + j, 1) for j in range(60)]
        text = "".join(word + pick.choice([" "] * 12 + ["  ", "\t", ", ", ".\n", "; "]) for word in words)
        rows.append((pick.choice(["en", "en", "de", None]), text))
    return rows + [("en", None), ("en", ""), ("xx", "only once"), ("fr", " ,. \n"), ("en", "the the the the the the")] * 3


@pytest.mark.parametrize("top, least", [(5, 30), (40, 5), (2000, 30), (3, 2)])
def test_collocations(spark, top, least):
    docs = phrase_docs()
    table = spark.createDataFrame([(i, lang, text, 1) for i, (lang, text) in enumerate(docs)],
                                  "doc_id long, lang string, text string, n long")
    found = collocations.collocations(table, top=top, least=least)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert {tuple(row) for row in found.collect()} == expected_collocations(docs, top, least)


def test_phrases_let_through_by_chance_change_nothing(spark):
    docs = phrase_docs()
    table = spark.createDataFrame(docs, "lang string, text string")
    found = {tuple(row) for row in collocations.collocations(table, top=10, least=5, map_bits=1 << 15).collect()}
    assert found == expected_collocations(docs, 10, 5)
    assert collocations.collocations(table.limit(0)).count() == 0


# -- token store --------------------------------------------------------------------

def test_parts_encode_like_whole_texts():
    vocabulary, pick = vocabulary_file("byte_bpe_50k.json"), random.Random(1)
    pool = [" ", "  ", "\n", "\t", "'s", "'", "a", "B", "é", "ß", "1", "²", "½", "…", "—", "\xa0", "\xad", ".", "word", "\r\n",
            "<|endoftext|>", "<|", "中", "文", "́", "क", "्", "😀", "​", "\x1c", "\x85", "ǅ", "ʰ", "　"]
    texts = ["".join(pick.choice(pool[:end]) for _ in range(pick.randrange(12))) for end in (20, len(pool)) for _ in range(5000)]
    table = part_table(vocabulary)
    for text, whole in zip(texts, bpe(vocabulary).encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(table.ids(text), "<u4").tolist() == whole.ids, ascii(text)


@pytest.mark.parametrize("ids", [[0], [1, 0, 4_000_000_000, 7], [0] * 1500, [3] * 511 + [90_000] * 514,
                                 [int(1.3 ** (i % 40)) for i in range(5000)]])
def test_segments_give_back_every_token(ids):
    segment = token_store.encode_segment(np.array(ids, np.uint32))
    assert token_store.decode_segment(segment, len(ids)).tolist() == ids
    assert [token_store.read_token(segment, place) for place in range(len(ids))] == ids


def test_token_store(spark, odd_docs, tmp_path):
    vocabulary, folder = vocabulary_file("byte_bpe_50k.json"), str(tmp_path / "store")
    token_store.write_token_store(odd_docs, vocabulary, folder, segment=1000)
    encode, start, ids = bpe(vocabulary), 0, []
    found = sorted(token_store.stored_documents(spark, folder).collect(), key=lambda row: row.start)
    assert [row.doc_id for row in found] == sorted((row.doc_id for row in odd_docs.collect()), key=lambda x: -1 if x is None else x)
    texts = defaultdict(list)
    for row in odd_docs.collect():
        own = encode.encode(row.text or "", add_special_tokens=False).ids + [0]
        texts[row.doc_id, len(own), zlib.crc32(np.array(own, "<u4").tobytes())].append(own)
    for row in found:
        assert row.start == start
        ids += texts[row.doc_id, row.n_tokens, row.ids_crc32].pop()
        start += row.n_tokens
    asked = [(place,) for place in [-1, 0, 0, start - 1, start, *random.Random(2).choices(range(start), k=500)]]
    read = token_store.tokens_at(spark, folder, spark.createDataFrame(asked, "position long"))
    assert {tuple(row) for row in read.collect()} == {(place, ids[place]) for place, in asked if 0 <= place < start}
    token_store.write_token_store(odd_docs.limit(0), vocabulary, folder + "-empty")
    assert token_store.stored_documents(spark, folder + "-empty").count() == 0


# -- boilerplate lines of large sites -------------------------------------------------

def test_many_boilerplate_lines_give_the_same_pages(spark, monkeypatch):
    pick = random.Random(6)
    pages = [(i, "big" if i % 3 else f"s{i % 5}", "\n".join(pick.choice(["home", " menu ", f"own {i}", "", "legal"]) for _ in range(6)))
             for i in range(300)] + [(900, None, None), (901, "big", "")]
    table = spark.createDataFrame(pages, "page_id long, site string, text string")
    few = line_frequency.drop_boilerplate_lines(table, table.site).collect()
    monkeypatch.setattr(line_frequency, "BROADCAST_LINES", 0)
    many = line_frequency.drop_boilerplate_lines(table, table.site).collect()
    assert Counter(few) == Counter(many) and len(few) == len(pages)
    shares = defaultdict(Counter)
    for _, site, text in pages:
        shares[site].update({line.strip() for line in (text or "").split("\n") if line.strip()})
    sizes = Counter(site for _, site, _ in pages)
    for page in few:
        text = dict((i, t) for i, _, t in pages)[page.page_id]
        kept = None if text is None else "\n".join(
            line for line in text.split("\n") if not line.strip()
            or not (shares[page.site][line.strip()] > 0.1 * sizes[page.site] and shares[page.site][line.strip()] >= 5))
        assert page.text == kept
