"""Corpus operators against plain versions of the same rules, on small tables with odd rows."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

from revlens.llm import language, mixing, pieces, quality, simhash, substrings, token_counts, token_files
from revlens.llm.text import HashedWords

DOCS = "doc_id long, text string, lang string, source string, n_chars int, found_id string, copies long, score double"
VOCABULARY = "the of and in stone river green hill walks over under house light dark morning evening".split()


def table(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, lang, source, len(t or ""), "x", None, 0.5) for i, t, lang, source in rows], DOCS)


@pytest.fixture(scope="module")
def rows():
    """Texts made up for the test: copies, near copies, shared passages, empty, null, odd and very long ones."""
    rnd = random.Random(5)
    say = lambda n: " ".join(rnd.choice(VOCABULARY) + str(rnd.randint(0, 40)) for _ in range(n))
    shared, copied = say(30), say(60)
    texts = [None, "", " \n\t ", "one", "two words", "a  b\tc\x0bd é ▁ 日本   x", "<|endoftext|> </s> It's", "x" * 3000, "a\x1fb \x1c C",
             copied, copied, copied.upper(), copied + " end", shared, f"{say(5)} {shared} {say(40)}",
             f"{say(50)}\n{shared}", f"{shared} {shared}", "same " * 90, say(6000), copied]
    texts += [f"{say(rnd.randint(1, 40))} {shared if rnd.random() < .4 else ''} {say(rnd.randint(0, 30))}" for _ in range(60)]
    return [(i * 3 - 9, t, "en", rnd.choice(["a", "a", "a", "b", "é", None])) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return table(spark, rows).repartition(5).cache()


def test_repeated_passages_match_a_scan_in_document_order(docs, rows):
    seen, want = set(), {}
    for i, text, *_ in sorted(rows, key=lambda r: r[0]):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for at in range(len(words) - 19):
            run = tuple(words[at:at + 20])
            if run in seen:
                gone[at:at + 20] = [True] * 20
            seen.add(run)
        want[i] = (len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode())
    found = substrings.remove_repeats(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found} == want
    assert all(sum(s.words for s in r.repeats) == r.n_removed and all(s.words >= 20 for s in r.repeats) for r in found)


def test_cutting_passages_keeps_columns_and_other_texts(docs, rows):
    removed = {r.doc_id: r for r in substrings.remove_repeats(docs).collect()}
    kept = substrings.drop_repeats(docs)
    assert kept.columns == docs.columns
    texts = {r.doc_id: r.text for r in kept.collect()}
    for i, text, *_ in rows:
        r = removed[i]
        if r.n_removed and r.n_removed == r.n_words:
            assert i not in texts
        else:
            assert texts[i] == (r.text if r.n_removed else text)


def test_a_column_may_be_named_like_the_repeats(docs):
    named = docs.withColumnRenamed("lang", "found")
    cut = substrings.drop_repeats(named)
    assert cut.columns == named.columns and {r.found for r in cut.collect()} == {"en"}


def test_rows_with_one_id_are_no_repeats_of_each_other(spark, rows):
    long_text = rows[8][1]
    twice = table(spark, [(7, long_text, "en", "a"), (7, long_text, "en", "a"), (None, long_text, "en", "a")])
    assert [r.n_removed for r in substrings.remove_repeats(twice).collect()] == [0, 0, 0]


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(prints, max_bits):
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= max_bits and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_near_duplicates_match_all_pairs(docs, rows):
    prints = {i: plain_fingerprint(t) for i, t, *_ in rows}
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert {i: r.fingerprint % 2**64 for i, r in found.items()} == prints
    assert {i: r.component_id for i, r in found.items()} == groups_of(prints, 3)
    first = {r.component_id for r in found.values()}
    kept = simhash.keep_one_per_group(docs.union(docs))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(first)


def test_links_of_crowded_keys_are_found_in_later_passes(spark):
    rnd = random.Random(2)
    base = [rnd.getrandbits(64) for _ in range(6)]
    prints = {p ^ sum(1 << b for b in rnd.sample(range(64), rnd.randint(0, 4))) for p in base for _ in range(60)}
    prints = dict(enumerate(sorted(prints)))
    nodes = spark.createDataFrame([(i, int(np.uint64(p).astype(np.int64))) for i, p in prints.items()], "node long, fingerprint long")
    linked = simhash.components(simhash.close_links(nodes, 3, key_rows=20)).collect()
    want = groups_of(prints, 3)
    assert {i: g for i, g in want.items() if sum(v == g for v in want.values()) > 1} == {r.node: r.component for r in linked}


def test_pieces_match_the_library(docs, rows):
    path = pieces.model_file()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    found = {r.doc_id: r for r in pieces.decode(pieces.encode(docs, path), path).collect()}
    for i, text, *_ in rows:
        ids = library.encode(text or "")
        assert found[i].ids == [*ids, library.eos_id()]
        assert found[i].text == library.decode(ids)


def test_pieces_of_words_with_repeating_pairs():
    path = pieces.model_file()
    model, library = pieces.PieceModel(path), sentencepiece.SentencePieceProcessor(model_file=path)
    rnd = random.Random(8)
    words = ["▁" + "".join(rnd.choice(["a", "b", "ab", "the", "in", "s", "é", "𠀀", "\n"]) for _ in range(40)) for _ in range(400)]
    ids, lengths = model.encode_words(words)
    assert [a.tolist() for a in np.split(ids, np.cumsum(lengths)[:-1])] == [library.encode(w[1:]) for w in words]


def test_each_different_word_is_encoded_once_over_all_texts():
    asked = []

    def encode(words):
        asked.extend(words)
        return np.array([ord(c) for w in words for c in w]), np.array([len(w) for w in words])

    known = HashedWords(encode, end=-1, held=100)
    for texts in (["b a\tb", None, "", " \n"], ["a é\x1cc\u00a0d b", "é"], [None]):
        ids, counts = known.encode(pa.array(texts, pa.string()))
        want = [[*map(ord, "".join(re.split("[ \t\n]+", t or ""))), -1] for t in texts]
        assert ids.tolist() == [i for own in want for i in own] and counts.tolist() == [len(own) for own in want]
    assert sorted(asked) == ["a", "b", "é", "é\x1cc\u00a0d"]


def test_token_files_hold_the_librarys_ids_in_order(spark, docs, rows, workdir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    token_files.write_token_files(docs, f"{workdir}/tokens", path)
    found = {r.doc_id: r for r in token_files.read_token_files(spark, f"{workdir}/tokens").collect()}
    start = 0
    for i, text, *_ in sorted(rows, key=lambda r: r[0]):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, token_files.END]
        assert (found[i].start, found[i].ids) == (start, ids)
        start += len(ids)
    sums = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.file_digests(spark, f"{workdir}/tokens").collect()}
    assert sums == {i: (r.start, len(r.ids), zlib.crc32(np.array(r.ids, "<u4").tobytes())) for i, r in found.items()}


def test_words_with_odd_characters_are_tokenized_as_in_the_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    library, own = Tokenizer.from_file(path), token_files.WordTokenizer(path)
    words = [f"a{chr(c)}B" for c in range(0x21, 0x250) if not chr(c).isspace()] + ["it's", "'S", "a_b__", "²x½", "é"]
    ids, lengths = own(words)
    for word, got in zip(words, np.split(ids, np.cumsum(lengths)[:-1])):
        assert got.tolist() == library.encode(word, add_special_tokens=False).ids, word


def test_any_range_of_a_compressed_sequence_can_be_read():
    rnd = np.random.default_rng(1)
    for ids in (rnd.integers(0, 9, 5000), np.zeros(777, np.int64), np.zeros(0, np.int64), np.array([4])):
        grammar = token_files.Grammar.compress(ids)
        assert grammar.tokens().tolist() == ids.tolist()
        for start, stop in ((0, 1), (100, 101), (50, 700), (3, 3)):
            assert grammar.tokens(start, min(stop, len(ids))).tolist() == ids[start:min(stop, len(ids))].tolist()


def test_compression_goes_on_until_no_pair_pays_for_its_rule():
    rnd = np.random.default_rng(2)
    phrases = [rnd.integers(0, 300, n) for n in rnd.integers(2, 40, 200)]
    runs = [np.full(n, 7) for n in (2, 3, 5, 64, 1001)]
    ids = np.concatenate([(phrases + runs)[i] for i in rnd.integers(0, len(phrases) + len(runs), 6000)])
    grammar = token_files.Grammar.compress(ids)
    assert grammar.tokens().tolist() == ids.tolist()
    uses = Counter([*grammar.symbols.tolist(), *grammar.rules.ravel().tolist()])
    assert all(uses[grammar.first_rule + i] for i in range(len(grammar.rules)))
    left, last = Counter(), None
    for pair in zip(grammar.symbols.tolist(), grammar.symbols[1:].tolist()):
        last = None if pair == last else pair  # of overlapping pairs, every other one counts
        left[last] += last is not None
    assert max(left.values()) < 4
    assert len(grammar.symbols) + 3 * len(grammar.rules) < len(ids) / 8


def test_mix_reaches_the_targets_and_repeats_at_most_three_times(docs):
    plan = mixing.planned_copies(docs.withColumnRenamed("copies", "other")).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert sum(r.target for r in {r.source: r for r in plan}.values()) == pytest.approx(sum(r.size for r in plan))
    for source in {r.source for r in plan}:
        own = [r for r in plan if r.source == source]
        assert own[0].source_size == sum(r.size for r in own) and own[0].target <= 3 * own[0].source_size + 1e-6
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= 2 * max(r.size for r in own)
        assert all(0 <= r.copies <= 3 for r in own)
        # One offset for all: every document gets one of two neighbouring numbers of copies, and only the sum is rounded.
        rate = own[0].target / own[0].source_size if own[0].source_size else 0
        assert all(abs(r.copies - rate) < 1 + 1e-9 for r in own) and abs(sum(r.copies for r in own) - len(own) * rate) < 1 + 1e-9
    copies = {r.doc_id: r.copies for r in plan}
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    assert mixed.groupBy("doc_id").count().collect() and {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == {
        i: n for i, n in copies.items() if n}


def test_excess_over_three_times_a_sources_size_is_shared_again(spark):
    sizes = spark.createDataFrame([("a", False, 900), ("b", False, 10), ("c", False, 90), ("", True, 0)],
                                  "mix_source string, mix_unnamed boolean, source_size long")
    got = {r.mix_source: r.target for r in mixing.source_targets(sizes).collect()}
    # 1:2:3 of 1000 would give b 333 and c 500: both stop at three times their size, and a takes the rest.
    assert got == {"a": 700.0, "b": 30.0, "c": 270.0, "": 0.0}


def labelled(spark):
    rnd = random.Random(3)
    say = lambda n: " ".join(rnd.choice(VOCABULARY) for _ in range(n))
    good = [(i, say(rnd.randint(20, 200)) + ".", "en", "a") for i in range(200)]
    bad = [(200 + i, rnd.choice([say(80).upper() + "!!", "&&& ".join(say(60).split()), "buy " * 70]), "en", "a") for i in range(60)]
    return table(spark, good + bad + [(900, None, None, None), (901, "", None, None)]), spark.createDataFrame(
        [(i, int(i < 200), 0) for i in range(260)] + [(900, None, None)], "doc_id long, quality int, toxic int")


def test_quality_of_documents_the_model_has_not_seen(spark):
    docs, labels = labelled(spark)
    found = quality.score_quality(docs, labels).collect()
    unseen = [r for r in found if r.held_out and r.doc_id < 900]
    assert len(unseen) > 30 and sum(r.predicted == int(r.doc_id < 200) for r in unseen) >= 0.95 * len(unseen)
    assert len(found) == docs.count() and all(0 <= r.score <= 1 for r in found)
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {r.doc_id for r in found if r.predicted}
    assert {r.score for r in quality.score_quality(docs, labels.where("quality = 1")).collect()} == {1.0}


def test_quality_follows_from_two_gaussian_densities():
    rnd = np.random.default_rng(6)
    width = len(quality.STATISTICS)
    classes = [rnd.standard_normal((n, width)) @ rnd.standard_normal((width, width)) + shift for n, shift in ((70, 0.0), (200, 0.7))]
    rows = [np.column_stack([np.ones(len(x)), x]) for x in classes]
    model = quality.QuadraticDiscriminant.fit(np.stack([r.T @ r for r in rows]), to_pooled=0.3, to_diagonal=0.2, ridge=1e-4)
    own = [np.cov(x, rowvar=False, bias=True) for x in classes]
    pooled = sum(len(x) * c for x, c in zip(classes, own)) / 270
    seen, density = np.vstack(classes)[::7], []
    for x, cov in zip(classes, own):
        cov = 0.7 * cov + 0.3 * pooled
        cov = 0.8 * cov + 0.2 * np.diag(np.diag(cov)) + 1e-4 * np.eye(width)
        apart = seen - x.mean(0)
        distance = (apart * np.linalg.solve(cov, apart.T).T).sum(1)
        density.append(len(x) / 270 * np.exp(-distance / 2) / np.sqrt(np.linalg.det(cov)))
    assert np.allclose(model.good(seen), density[1] / (density[0] + density[1]), atol=1e-9)


def test_language_of_documents_the_model_has_not_seen(spark):
    words = {"en": "the house of stone and light in a morning".split(), "de": "das haus aus stein und das licht am morgen".split(),
             "fr": "la maison de pierre et une lumière du matin".split()}
    rnd = random.Random(4)
    rows = [(i, " ".join(rnd.choices(words[lang], k=12)), lang, "a") for i, lang in enumerate(list(words) * 30)]
    docs = table(spark, [*rows, (500, None, "en", "a"), (501, "12 34 !", "en", "a"), (502, "the " * 9 + "x" * 999, None, "a"),
                         (503, "² ½ Ⅷ _ 日", None, "a"), (504, "² ½ Ⅷ _ ٣", None, "a")])
    path = pieces.model_file()
    model = language.fit(docs.where("doc_id < 60"), path)
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(docs, model, path).collect()}
    assert all(found[i][0] == lang for i, _, lang, _ in rows[60:])
    assert found[500] == found[501] == found[504] == ("und", 0.0) and found[502][0] == "en" and found[503][0] != "und"
    assert language.fit(docs.where("false"), path) is None
    assert {r.lang_pred for r in language.identify(docs, None, path).collect()} == {"und"}


def test_a_word_counts_all_its_segmentations():
    found = language.Pieces(pieces.model_file())
    number = {t: i for i, t in enumerate(found.texts)}
    words = ["▁the", "▁river", "▁𠀀a", "▁", "stone's", "▁international", "▁" + "counterrevolutionaries" * 3, "日本" * 40, "a" * 500]
    for corpus in (1e2, 1e13):  # in a large corpus, a character outside the vocabulary is very unlikely
        chance = np.random.default_rng(0).random((found.size + 1, 2)) / 100
        chance[-1] = 0.01 / corpus

        def total(word):
            sums = [(Fraction(1), Fraction(1))]
            for end in range(1, len(word) + 1):
                parts = ((start, word[start:end]) for start in range(max(0, end - found.longest), end))
                rows = [(sums[s], chance[number.get(p, -1)]) for s, p in parts if p in number or len(p) == 1]
                sums.append(tuple(sum(a[k] * Fraction(b[k]) for a, b in rows) for k in range(2)))
            return [math.log(s.numerator) - math.log(s.denominator) for s in sums[-1]]

        assert np.allclose(language.LanguageModel(["a", "b"], chance).words(found, words), [total(w) for w in words], rtol=1e-10)


def test_token_totals_follow_changes_and_repeated_commits(spark, workdir):
    columns = "source string, lang string, tokenizer string, before long, after long"
    first = spark.createDataFrame([("a", "en", "v1", None, 10), ("a", "en", "v1", None, 5), (None, None, "v1", None, 7)], columns)
    second = spark.createDataFrame([("a", "en", "v1", 10, 12), ("a", "en", "v1", 5, None), (None, None, "v1", 7, None)], columns)
    assert token_counts.totals(spark, workdir).collect() == []
    assert token_counts.commit(first, workdir, "1") and token_counts.commit(second, workdir, "2")
    assert not token_counts.commit(first, workdir, "1")
    assert [tuple(r) for r in token_counts.totals(spark, workdir).collect()] == [("a", "en", "v1", 1, 12)]


def test_empty_tables_give_empty_results(spark, docs, workdir):
    none, path = docs.limit(0), pieces.model_file()
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (substrings.remove_repeats(none), substrings.drop_repeats(none), simhash.near_duplicates(none),
                   simhash.keep_one_per_group(none), pieces.encoded_digests(none, path), mixing.mix_sources(none),
                   mixing.planned_copies(none), quality.score_quality(none, labels), quality.keep_good(none, labels),
                   language.identify(none, language.fit(none, path), path)):
        assert result.collect() == []
    token_files.write_token_files(none, f"{workdir}/none", os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    assert token_files.read_token_files(spark, f"{workdir}/none").collect() == []
