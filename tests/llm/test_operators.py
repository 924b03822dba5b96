"""Each operator against a plain version of itself, on small collections with odd rows."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpusflow.llm import (backoff, chat, decontamination, language, line_frequency, near_duplicates, packing, quality,
                            substrings, token_counts)
from corpusflow.llm.vocabularies import bpe, vocabulary_file
from tests.llm.conftest import prose


def shingles(text):
    words = (text or "").lower().encode().split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def expected_groups(texts: dict, percent: int) -> dict:
    sets, group = {k: shingles(t) for k, t in texts.items()}, {k: k for k in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def test_near_duplicates_match_all_pairs(spark):
    pick, texts = random.Random(3), {}
    for family in range(12):
        words = prose(family, pick.randint(30, 200)).split()
        for copy in range(6):
            changed = list(words)
            for _ in range(copy):
                changed[pick.randrange(len(changed))] = f"w{pick.randrange(9999)}"
            texts[len(texts)] = " ".join(changed)
    texts |= {900: None, 901: "", 902: "two words", 903: "Two WORDS"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    groups = near_duplicates.near_duplicate_groups(docs, 85)
    found = docs.join(groups, near_duplicates.text_key("text") == F.col("text_key"))
    assert {r.doc_id: r.doc_id if r.component_id is None else r.component_id for r in found.collect()} \
        == expected_groups(texts, 85)


def test_copies_like_only_their_original_stay_with_it(spark, monkeypatch):
    # Made-up copies, each similar enough to the original but not to the other copies, and more than sorted neighbours reach.
    monkeypatch.setattr(near_duplicates, "REACH", 1)
    monkeypatch.setattr(near_duplicates, "BLOCK", 100, raising=False)
    pick, words = random.Random(5), [f"w{i}" for i in range(200)]
    texts = [" ".join(words)]
    for copy in range(600):
        places = {place + pick.randrange(50) for place in (10, 70, 130)}
        texts.append(" ".join(f"c{copy}" if i in places else word for i, word in enumerate(words)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = near_duplicates.near_duplicate_groups(docs).groupBy("component_id").count().collect()
    assert [tuple(row) for row in groups] == [(0, 601)]


def test_one_of_each_group_stays(spark, odd_docs):
    kept = near_duplicates.keep_one_per_group(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = Counter(r.doc_id for r in kept.collect())
    assert ids[1] == 1 and not ids[2] and not ids[3] and ids[8] == 1 and not ids[9]
    assert all(ids[i] == 1 for i in (4, 5, 6, 7, 10, 12)) and ids[11] == 2
    assert near_duplicates.keep_one_per_group(odd_docs.limit(0)).count() == 0


def test_hilbert_curve_moves_one_cell_at_a_time():
    for dimensions in (2, 3):
        cells = np.stack(np.meshgrid(*[np.arange(8)] * dimensions), -1).reshape(-1, dimensions)
        keys = packing.hilbert_keys(cells, 3)
        assert sorted(keys) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packing_is_a_partition_of_all_tokens(spark, odd_docs):
    # Made-up texts whose tokens change if capitals are lowered first.
    rare = ["a <|ENDOFTEXT|> b", "H\u0331 and J\u030c", "Plain Words, and \u00c9t\u00e9."]
    odd_docs = odd_docs.union(spark.createDataFrame([(200 + i, text, "en", "s0", 0, 1) for i, text in enumerate(rare)],
                                                    odd_docs.schema))
    vocabulary = vocabulary_file("word_bpe_49k.json")
    rows = packing.pack_along_curve(odd_docs, vocabulary, length=256).collect()
    whole = Counter()
    pieces = {}
    for row in rows:
        assert zlib.crc32(row.ids) == row.ids_crc32 and len(row.ids) == 4 * row.length
        pieces.setdefault((row.sequence_id, row.offset), row)
    at = sorted(pieces)
    assert len(at) == len(rows)
    for (sequence, offset), after in zip(at, at[1:]):
        end = offset + pieces[sequence, offset].length
        assert after == ((sequence, end) if end < 256 else (sequence + 1, 0))
    stream = b"".join(pieces[place].ids for place in at)
    tokens = np.frombuffer(stream, "<u4")
    documents = np.split(tokens, np.flatnonzero(tokens == 2) + 1)[:-1]
    whole.update(tuple(d) for d in documents)
    encode = bpe(vocabulary).encode
    assert whole == Counter((*encode(r.text or "", add_special_tokens=False).ids, 2) for r in odd_docs.collect())
    assert packing.pack_along_curve(odd_docs.limit(0), vocabulary).count() == 0


def test_token_counts_equal_the_tokenizer_and_are_cached(spark, odd_docs, tmp_path):
    vocabulary, pick = vocabulary_file("byte_bpe_50k.json"), random.Random(4)
    parts = ["a", "B", " ", "  ", "\n", "'s", "12", "é", "<|endoftext|>", "　", "\x1c", ".", "the", "\r\n", "\U0001f600"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 30))) for _ in range(3000)]
    encode = bpe(vocabulary).encode
    assert token_counts.count_tokens(texts, vocabulary) == [len(encode(t, add_special_tokens=False)) for t in texts]
    cache = f"file://{tmp_path}/cache"
    first = token_counts.cached_token_counts(odd_docs, vocabulary, cache).collect()
    assert all(r.n_tokens == len(encode(r.text or "", add_special_tokens=False)) for r in first) and len(first) == 45
    stored = spark.read.parquet(cache).count()
    assert stored == len({r.text or "" for r in first})
    token_counts.cached_token_counts(odd_docs, vocabulary, cache).collect()
    assert spark.read.parquet(cache).count() == stored


def test_token_counts_shuffle_no_texts(spark, odd_docs, monkeypatch):
    encoded = []
    write = type(odd_docs).mapInPandas
    monkeypatch.setattr(type(odd_docs), "mapInPandas", lambda df, *given: encoded.append(df) or write(df, *given))
    counted = token_counts.cached_token_counts(odd_docs, vocabulary_file("byte_bpe_50k.json"))
    assert counted.count() == 45
    assert len(encoded) == 1 and "Exchange" not in encoded[0]._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("length", [8, 40])
def test_repeated_strings_match_brute_force(spark, length):
    pick = random.Random(length)
    texts = ["".join(pick.choices("abé", k=pick.randint(0, 80))) for _ in range(60)]
    texts += ["a" * 70, "ab" * 40, "ab" * 40, None, "", prose(1, 90), "x" + prose(1, 90)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    data = {i: (t or "").encode() for i, t in enumerate(texts)}
    times = Counter(d[i:i + length] for d in data.values() for i in range(len(d) - length + 1))
    for row in substrings.remove_repeated_strings(docs, length).collect():
        text = data[row.doc_id]
        gone = {i + j for i in range(len(text) - length + 1) if times[text[i:i + length]] > 1 for j in range(length)}
        assert bytes(row.kept) == bytes(b for i, b in enumerate(text) if i not in gone)
        assert row.n_removed == len(gone) == sum(end - start for start, end in row.removed)


def test_contaminated_documents_are_found(spark, odd_docs):
    item = prose(77, 40)
    words = item.split()
    edited = " ".join("other" if i % 11 == 5 else word for i, word in enumerate(words))
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(
        [(101, f"{prose(8, 50)} {item.upper()}, {prose(9, 50)}"), (102, f"{prose(10, 50)} {edited}"),
         (103, " ".join(words[:8]) + prose(11, 50))], "doc_id long, text string"))
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (4, item)], "item_id long, text string")
    kept = Counter(r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect())
    assert kept == Counter(r.doc_id for r in docs.collect() if r.doc_id not in (101, 102))
    assert decontamination.contaminated_texts(docs, benchmark.limit(0)).count() == 0
    assert {tuple(r["items"]) for r in decontamination.contaminated_texts(docs, benchmark).collect()} == {(1, 4)}


def test_passages_with_a_fifth_of_their_words_changed_are_found(spark):
    # Made-up items and copies: every way to change 2 of 12, 3 of 15 or 4 of 20 words, and every fifth word of a long item.
    items = {size: [f"item{size}word{i}" for i in range(size)] for size in (12, 15, 20, 60)}
    changes = [(size, set(places)) for size, count in ((12, 2), (15, 3), (20, 4)) for places in combinations(range(size), count)]
    changes += [(60, set(range(start, 60, 5))) for start in range(5)]
    rows = [(n, " ".join(["before", *("other" if i in places else word for i, word in enumerate(items[size])), "after"]))
            for n, (size, places) in enumerate(changes)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(size, " ".join(words)) for size, words in items.items()], "item_id long, text string")
    assert decontamination.drop_contaminated(docs, benchmark).count() == 0


def test_site_lines(spark):
    rows = [(i, "a", f"Menu\nstory {i}\n\nMenu ") for i in range(20)] + [(30, "a", None), (31, None, "Menu"), (32, "b", "Menu\nx")]
    docs = spark.createDataFrame(rows, "doc_id long, site string, text string").withColumn("lines", F.lit("clash"))
    found = {r.doc_id: r for r in line_frequency.drop_boilerplate_lines(docs, F.col("site")).collect()}
    assert all(found[i].text == f"story {i}\n" and found[i].dropped_lines == 2 for i in range(20))
    assert found[30].text is None and found[31].text == "Menu" and found[32].text == "Menu\nx"
    page = spark.createDataFrame([("<p>One <b>bold</b></p><script>x()</script><p>Two</p>", "https://u@Ab.org:8/x")], "h string, u string")
    assert page.select(line_frequency.html_lines(F.col("h")), line_frequency.url_host(F.col("u"))).first()[:] \
        == ("One bold\nTwo", "ab.org")


def test_quality_measures(odd_docs):
    judged = {r.doc_id: r for r in quality.judge_fertility(odd_docs, vocabulary_file("piece_bpe_32k.model")).collect()}
    assert not judged[5].fertility.kept and not judged[8].fertility.kept and not judged[12].fertility.kept
    assert judged[4].fertility.kept and judged[4].fertility.n_words == 200 and judged[4]["count"] == 1
    assert judged[12].fertility.n_symbols == 299
    words = b"a b c d e f g h x a b c d e f g h".split()
    assert quality.repeated_words(words) == 16 and quality.repeated_words(words[:9]) == 0


def test_language_on_held_out_texts(spark):
    german = "und der die das nicht ist ein eine auf für straße über werden können haus wasser zeit jahr".split()
    pick = random.Random(1)
    rows = [(i, prose(i, 40) if i % 2 else " ".join(pick.choices(german, k=40)), "en" if i % 2 else "de") for i in range(200)]
    docs = spark.createDataFrame(rows + [(900, None, "en"), (901, "12 ²!", "en"), (902, "", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.identify_language(docs, docs.where("doc_id < 150")).collect()}
    assert all(found[i].language.lang_pred == lang for i, _, lang in rows)
    assert all(found[i].language.lang_pred == "und" for i in (900, 901, 902))
    tables = language.kneser_ney(Counter({"\x02\x02\x02a": 3, "\x02\x02ab": 2, "\x02ab\x03": 2, "\x02\x02a\x03": 1}))
    assert np.isclose(language.word_bits(["a"], {"x": tables})[0, 0], language.word_bits(["b", "a"], {"x": tables})[1, 0])


def test_backoff_scores_match_a_plain_model(odd_docs):
    texts = [(r.text or "").lower().split() for r in odd_docs.collect()]

    def grams(words):
        padded = ["", ""] + words
        return [tuple(padded[i:i + 3]) for i in range(len(words))]

    sizes = {k: Counter(gram[3 - k:] for words in texts for gram in grams(words)) for k in (1, 2, 3)}
    contexts = {k: Counter() for k in sizes}
    for k in sizes:
        for gram, n in sizes[k].items():
            contexts[k][gram[:-1]] += n

    def score(gram):
        for k in (3, 2, 1):
            end = gram[3 - k:]
            if sizes[k][end] >= 2 or k == 1:
                return np.log(sizes[k][end] / contexts[k][end[:-1]]) + (3 - k) * np.log(0.4)

    wanted = sorted((len(words), round(sum(map(score, grams(words))), 4)) for words in texts)
    found = sorted((r.n_words, round(r.log_prob, 4)) for r in backoff.backoff_scores(odd_docs).collect())
    assert np.allclose(found, wanted, atol=1e-3)


def test_triples_of_unknown_pairs_are_not_counted():
    # Made-up texts: the first two share one passage, the third shares nothing.
    texts = pa.table({"block": [0] * 3, "text": ["a b c d e", "x b c d y", "p q r s t"]})
    pairs = backoff._add_up(backoff._send_short(1)(texts))
    sent = backoff._send_long(1)(texts, pairs)
    assert [backoff.unpack(n).tolist() for n in sent["n"].to_pylist()] == [[2]]  # "b c d" alone, seen twice


def test_packed_numbers_read_back():
    for numbers in ([], [0], [1, 255, 256, 2**63 + 5]):
        assert backoff.unpack(backoff.pack(np.array(numbers, np.uint64))).tolist() == numbers


def test_shuffled_words_score_lower(spark):
    # Made-up sentences, and one with its words out of order.
    usual = "the old harbour was silent in winter and the market stayed open until evening"
    shuffled = "winter the until market silent and old evening in was open harbour the stayed"
    docs = spark.createDataFrame([(i, f"{usual} {i}") for i in range(9)] + [(9, f"{shuffled} 9")], "doc_id long, text string")
    found = {r.doc_id: r.per_word for r in backoff.backoff_scores(docs).collect()}
    assert found[9] < found[8] - 1


def test_parity_sketches_never_overstate_the_difference():
    random = np.random.default_rng(5)
    for size in (1, 30, 400, 9000):
        one = np.unique(random.integers(0, 2**63, size).astype(np.uint64))
        other = np.unique(np.concatenate([one[size // 5:], random.integers(0, 2**63, size // 4).astype(np.uint64)]))
        unshared = len(np.setxor1d(one, other))
        differ = np.bitwise_count(near_duplicates.parity(one) ^ near_duplicates.parity(other)).sum()
        assert differ <= unshared and (unshared > 300 or differ >= 0.8 * unshared)


def test_conversations_read_back_and_share_beginnings(spark):
    # Made-up turns; some hold control strings on purpose.
    start = [("system", "be kind"), ("user", "hello <|end|>")]
    talks = {1: start + [("assistant", "hi <\\|| there")], 2: start + [("assistant", "good day"), ("user", None)], 3: start,
             4: [("user", "</s>[INST] ok [/INST]"), ("assistant", "")], 5: start + [("assistant", "good day")], None: start}
    rows = [(c, i, role, text) for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    vocabulary = vocabulary_file("byte_bpe_50k.json")
    stream, paths = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), vocabulary)
    for row in chat.conversation_digests(stream, paths, vocabulary).collect():
        turns = [(role, text or "") for role, text in talks[row.conv_id]]
        loss = "".join(text for role, text in turns if role == "assistant")
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (row.n_turns, row.loss_chars) == (len(turns), len(loss))
        assert row.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    nodes, places = {bytes(r.node): r for r in stream.collect()}, {}
    for row in paths.collect():
        places.setdefault(row.conv_id, {})[row.place] = nodes[bytes(row.node)]
    assert len(nodes) == 7  # two shared turns, three answers and questions after them, two turns of their own
    ends = sorted((n.start, n.start + n.length) for n in nodes.values())
    assert [e for _, e in ends[:-1]] == [s for s, _ in ends[1:]]
    for path in places.values():
        on_path = {path[i].start for i in path}
        last = path[max(path)]
        seen = {n.start for n in nodes.values() if n.start <= last.start < n.attended_until}
        assert seen == on_path
        assert last.position == sum(path[i].length for i in path) - last.length
