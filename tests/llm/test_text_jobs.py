"""Text jobs against plain-Python statements of their rules, on made-up texts with odd rows among them."""

from __future__ import annotations

import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import byte_dedup, compression, decontamination, jaccard, line_dedup, packing, passage_dedup, quality, token_counts, toxicity
from ledgerlens.llm import text as T
from ledgerlens.llm.cuckoo import CuckooFilter
from ledgerlens.llm.documents import packed, unpacked
from ledgerlens.llm.recurrent import AttentiveReader
from ledgerlens.llm.subwords import vocabulary
from ledgerlens.llm.suffixes import suffix_array

SCHEMA = "doc_id bigint, text string, row_key string, number string, score string, key int"


def made_up_texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 7)))
    passage = " ".join(word() for _ in range(90))
    texts = [" ".join(word() for _ in range(rng.randint(0, 120))) for _ in range(30)]
    texts += [f"{texts[i]} {passage}\n Shared Line \n{word()}" for i in range(12)]
    long = " ".join(word() for _ in range(200))
    texts += [long, long, long.replace(" ", "  ", 1), f"{long} {word()}", "", " \n\t\n", "x", "a b", "A b", passage * 3]
    return [*enumerate(texts), (900, None), (901, None), (5, texts[5]), (None, passage), (None, None)]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture()
def docs(spark, rows):
    return spark.createDataFrame([(a, b, "x", None, "y", 1) for a, b in rows], SCHEMA).repartition(3)


@pytest.fixture()
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def known(rows):
    """Rows with ids of their own, for rules that compare documents by id."""
    return {a: b or "" for a, b in rows if a is not None}


def test_line_dedup_drops_lines_of_many_documents(docs, rows, nothing):
    key = lambda line: line.strip(" \t\r\f\v").lower()
    held = Counter(k for _, text in rows for k in {key(line) for line in (text or "").split("\n")})
    want = Counter((a, b and "\n".join(x for x in b.split("\n") if not key(x) or held[key(x)] < 10)) for a, b in rows)
    got = line_dedup.drop_shared_lines(docs)
    assert got.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in got.collect()) == want
    assert line_dedup.drop_shared_lines(nothing).count() == 0


def test_lines_are_dropped_where_documents_are_read(spark, rows):
    """Neither texts nor marks are shuffled."""
    plan = line_dedup.drop_shared_lines(spark.createDataFrame(rows, "doc_id bigint, text string"))._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "Exchange" not in plan


@pytest.mark.parametrize("most", [1 << 20, 0])
def test_lines_that_the_filters_take_for_repeated_ones_stay(spark, monkeypatch, docs, most):
    """The filters hold all lines of two documents, but the limit is ten."""
    monkeypatch.setattr(line_dedup, "MOST_MISTAKES", most)
    index = line_dedup.LineIndex.empty(spark, 2).add(docs)
    index = line_dedup.LineIndex(index.counts, index.filters, 10)
    wrong = line_dedup.mistakes(index, line_dedup.sent_filters(index))
    assert wrong is None if most == 0 else len(wrong) > 0
    got = unpacked(line_dedup.without_lines(packed(docs), index, added=True), docs)
    assert Counter(got.collect()) == Counter(line_dedup.drop_shared_lines(docs).collect())


def test_documents_outside_the_index_lose_only_its_repeated_lines(spark, docs):
    """A filter that runs full holds every line, also those that the index has never met."""
    index = line_dedup.LineIndex.empty(spark).add(docs)
    full = spark.createDataFrame([(shard, b"") for shard in range(line_dedup.SHARDS)], "shard int, filter binary")
    other = spark.createDataFrame([(1, "new\nSHARED line\n"), (2, None), (None, "new")], "doc_id bigint, text string")
    for filters in (index.filters, full):
        got = line_dedup.without_lines(packed(other), line_dedup.LineIndex(index.counts, filters, 10))
        assert {(r.rest.doc_id, r.text, r.n_lines, r.n_dropped) for r in got.collect()} == {(1, "new\n", 3, 1), (2, None, 1, 0), (None, "new", 1, 0)}


def test_removing_documents_undoes_adding_them(spark, docs):
    some = docs.where("doc_id < 35")
    before = line_dedup.LineIndex.empty(spark, 3).add(some)
    after = before.add(docs).remove(docs)
    assert sorted(after.counts.collect()) == sorted(before.counts.collect())
    assert sorted(after.repeated().collect()) == sorted(before.repeated().collect())


def test_cuckoo_filter_finds_all_keys_and_forgets_removed_ones():
    keys = np.random.default_rng(1).integers(0, 2**63, 3_000, dtype=np.uint64)
    table = CuckooFilter(1024)
    table.add(keys)
    assert not table.full and table.contains(keys).all()
    table.discard(keys[:1500])
    assert table.contains(keys[1500:]).all() and table.contains(keys[:1500]).mean() < 0.01
    saved = table.to_bytes()
    again = CuckooFilter(1024, saved)
    again.add(keys[:1500])
    assert again.contains(keys).all() and CuckooFilter(1024, saved).to_bytes() == table.to_bytes() == saved


def test_passage_dedup_keeps_the_earliest(docs, rows, nothing):
    seen: dict[tuple, int] = {}
    want = {}
    for doc, text in sorted(known(rows).items()):
        words = text.split()
        gone = set()
        for i in range(len(words) - 12):
            if seen.setdefault(tuple(words[i : i + 13]), doc) < doc:
                gone.update(range(i, i + 13))
        want[doc] = " ".join(w for i, w in enumerate(words) if i not in gone)
    got = passage_dedup.drop_earlier_passages(docs).where("doc_id IS NOT NULL").collect()
    assert {r.doc_id: r.text for r in got} == want
    assert passage_dedup.drop_earlier_passages(nothing).count() == 0


def test_byte_dedup_removes_all_copies(docs, rows, nothing):
    texts = {(a, b): (b or "").encode() for a, b in rows}
    held = Counter(t[i : i + 100] for t in texts.values() for i in range(len(t) - 99))
    want = Counter()
    for a, b in rows:
        t, gone = texts[a, b], set()
        for i in range(len(t) - 99):
            if held[t[i : i + 100]] > 1:
                gone.update(range(i, i + 100))
        want[a, bytes(x for i, x in enumerate(t) if i not in gone)] += 1
    got = byte_dedup.drop_repeated_bytes(docs, 100).collect()
    assert Counter((r.doc_id, bytes(r.kept)) for r in got) == want
    assert byte_dedup.drop_repeated_bytes(nothing).count() == 0


def test_suffixes_are_sorted():
    data = np.random.default_rng(2).integers(97, 99, 300).astype(np.uint8)
    whole = data.tobytes()
    assert suffix_array(data, 400).tolist() == sorted(range(300), key=lambda i: whole[i:])


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_jaccard_groups(docs, rows, nothing, size, percent):
    sets = {}
    for doc, text in (known(rows) | {2**63 - 1: rows[-2][1]}).items():  # a null id is the largest
        w = text.lower().split()
        sets[doc] = {tuple(w[i : i + size]) for i in range(max(len(w) - size, 0) + 1)} if w else set()
    group = {doc: doc for doc in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = jaccard.similar_groups(docs, size, percent).where("doc_id IS NOT NULL").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {d: (len(sets[d]), group[d]) for d in known(rows)}
    assert jaccard.similar_groups(nothing, size, percent).count() == 0


def test_parts_with_equal_keys_are_found_in_their_buckets():
    rng = np.random.default_rng(3)
    keys = rng.integers(0, 2**64, 60_000, dtype=np.uint64)
    keys[rng.integers(0, 60_000, 3_000)] = keys[rng.integers(0, 60_000, 3_000)]
    parts = keys, np.arange(60_000), np.arange(60_000) % 9
    dealt = pa.Table.from_batches([jaccard.in_buckets(*(x[a : a + 20_000] for x in parts)) for a in (0, 20_000, 40_000)]).sort_by("bucket")
    assert dealt.num_rows <= 3 << jaccard.BUCKET_BITS
    found = pa.Table.from_batches(jaccard.shared_keys(dealt.combine_chunks().to_batches(max_chunksize=777)))
    times = Counter(keys.tolist())
    wanted = [i for i, key in enumerate(keys.tolist()) if times[key] > 1]
    assert sorted(zip(found["number"].to_pylist(), found["needed"].to_pylist())) == [(i, i % 9) for i in wanted]
    assert found["key"].combine_chunks().value_counts().field("counts").to_pylist().count(1) == 0


def test_one_row_of_each_group_stays(spark):
    """Copies with one id or none, and two texts under one id."""
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(40)) for name in "abcd")
    rows = [(1, a), (2, a + " more"), (2, b), (3, c), (3, c), (None, d), (None, d), (None, d + " more"), (None, b), (4, ""), (4, ""), (None, None)]
    docs = spark.createDataFrame([(i, text, "own") for i, text in rows], "doc_id bigint, text string, row_key string").repartition(3)
    got = jaccard.one_of_each_group(docs)
    assert got.columns == docs.columns
    kept = Counter((r.doc_id, r.text) for r in got.where("row_key = 'own'").collect())
    last = next(text for i, text in kept if i is None and text)
    assert last in (d, d + " more")
    assert kept == Counter([(1, a), (2, b), (3, c), (None, last), (4, ""), (4, ""), (None, None)])


def test_contamination_counts_words_in_shared_windows(spark, docs, rows, nothing):
    passage = rows[-2][1]
    bench = spark.createDataFrame([(1, passage[40:200]), (10, "a B"), (2, None), (None, "x"), (3, "")], "item_id int, text string")
    letters = lambda t: "".join(c if c.isalnum() or ord(c) > 127 else " " for c in (t or "").lower()).split()
    windows = {("x",): set()}  # of the item without an id
    for item, text in ((1, passage[40:200]), (10, "a b")):
        w = letters(text)
        for i in range(max(len(w) - 10, 0) + 1):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(str(item))
    want, untouched = Counter(), Counter()
    for doc, text in rows:
        w, hit, items = letters(text), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if (found := windows.get(tuple(w[i : i + n]))) is not None:
                    hit.update(range(i, i + n))
                    items |= found
        want[doc, len(w), len(hit), tuple(sorted(items))] += 1
        if not hit:
            untouched[doc, text] += 1
    got = decontamination.contamination(docs, bench).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in got) == want
    assert decontamination.contamination(nothing, bench).count() == 0
    clean = decontamination.clean_documents(docs, bench)
    assert clean.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in clean.where("row_key = 'x' AND key = 1").collect()) == untouched


def test_packing_is_gapless_and_whole(docs, rows, nothing):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    got = packing.packed_pieces(docs, packing.default_tokenizer(), capacity=64).collect()
    total = sum(len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1 for _, text in rows)
    assert sum(r.length for r in got) == total
    ends = Counter()
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 64 and len(ends) <= -(-total // 64) + 2
    assert packing.packed_pieces(nothing, packing.default_tokenizer()).count() == 0


def test_longest_match_counts():
    pieces, word = {b"ab", b"abcd", b"bc", b"cd"}, b"abcabcdbce"
    data = np.frombuffer(word, dtype=np.uint8)
    assert token_counts.LongestMatch(pieces).counts(data, np.array([0]), np.array([len(word)])).tolist() == [5]


def test_compression_rules_and_counts(docs, rows, nothing):
    got = compression.compression_rules(docs).collect()
    assert Counter((r.doc_id, r.n_words) for r in got) == Counter((a, len((b or "").split())) for a, b in rows)
    assert not any(r.kept for r in got if r.n_words < 10)
    assert compression.compression_rules(nothing).count() == 0


def test_compression_tells_text_from_noise(spark):
    """Prose is kept; noise made up for the test is not, from 150 bytes on."""
    prose = (
        "The shop opens at nine and closes when the last customer has left. On Mondays a van brings bread, milk and vegetables "
        "from two farms nearby, and whoever comes early can choose. My aunt used to work there before she moved to the coast; "
        "she still asks about the old scales, the cat in the window, and whether anybody has repaired the bell above the door. "
        "Nobody has, of course. People knock on the counter instead, which seems to suit everyone except the owner's brother."
    )
    rng = random.Random(5)
    signs = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    noise = " ".join("".join(rng.choices(signs, k=9)) for _ in range(400))
    sizes = (150, 200, 300, 450)
    texts = [(n, prose[:n]) for n in sizes] + [(-n, noise[:n]) for n in (*sizes, 700, 1_500, 3_900)]
    got = compression.compression_rules(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()
    assert not any(r.base_failed for r in got)
    assert {r.doc_id for r in got if r.kept} == set(sizes)


def test_reader_slopes_match_differences():
    rng, reader = np.random.default_rng(0), AttentiveReader(3, 2)
    reader.weights = {k: v.astype(np.float64) for k, v in reader.weights.items()}
    vectors, words, labels = rng.normal(size=(9, 3)), rng.integers(0, 9, (4, 6)), np.array([0, 1, 1, 0.0])
    words[0, 3:] = -1

    def loss() -> float:
        odds = reader.log_odds(vectors, words)
        return float(np.mean(np.logaddexp(0, odds) - labels * odds))

    slopes, to_vectors = reader.slopes(vectors, words, labels)
    for word in (words[0, 0], words[1, 5]):
        vectors[word, 1] += 1e-3
        up = loss()
        vectors[word, 1] -= 2e-3
        slope = (up - loss()) / 2e-3
        vectors[word, 1] += 1e-3
        assert slope == pytest.approx(float(to_vectors[words.T == word][:, 1].sum()), abs=1e-4)
    for name, weight in reader.weights.items():
        at = tuple(rng.integers(0, n) for n in weight.shape)
        old = weight[at]
        weight[at] = old + 1e-3
        up = loss()
        weight[at] = old - 1e-3
        slope, weight[at] = (up - loss()) / 2e-3, old
        assert slope == pytest.approx(float(slopes[name][at]), abs=1e-4)


def test_words_move_down_their_slopes():
    """A word's vector and its n-grams' average go against the slope; features without a vector stay."""
    data = np.frombuffer(b"abcd xy", dtype=np.uint8)
    known = vocabulary(T.Texts(0, data, np.array([0, 7])), 10)
    table = np.full((1 << 10, 2), 0.5, dtype=np.float32)
    long, short = known.which
    table[known.ids[known.first[short]]] = 0
    words = toxicity.SpelledWords(table, known)
    before = words.vectors(known.which)
    assert before.tolist() == [[0.5] * 4, [0] * 4]
    words.learn(known.which, np.tile([1.0, -1.0, 1.0, -1.0], (2, 1)))
    after = words.vectors(np.array([long, short]))
    assert (np.sign(after[0] - before[0]) == [-1, 1, -1, 1]).all()
    assert after[1].tolist() == [0] * 4


def test_classifiers_hold_up_on_unseen_documents(spark):
    """Made-up labels: toxic texts have a word of one stem, bad ones are marked with signs."""
    rng = random.Random(9)
    texts, labels = [], []
    for i in range(600):
        words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(60)]
        toxic, good = i % 3 == 0, i % 4 > 0
        if toxic:
            words[rng.randrange(60)] = words[rng.randrange(60)] = "zorq" + rng.choice("abc")
        texts.append((i, " ".join(words if good else [w + "###" for w in words])))
        labels.append((i, int(good), int(toxic)))
    docs, marks = spark.createDataFrame(texts, "doc_id bigint, text string"), spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    away = quality.held_out(3, 1)
    for label, scores in (
        ("quality", quality.quality_scores(docs, quality.quality_model(docs, marks, away))),
        ("toxic", toxicity.toxicity_scores(docs, toxicity.toxicity_model(docs, marks, away))),
    ):
        unseen = scores.join(marks, "doc_id").where(away).select(((F.col("score") >= 0.5).cast("int") == F.col(label)).cast("int").alias("right"))
        assert unseen.agg(F.avg("right")).first()[0] > 0.9


def test_without_labels_scores_are_neutral(spark, docs, nothing):
    marks = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    for texts, count in ((docs, docs.count()), (nothing, 0)):
        scores = quality.quality_scores(texts, quality.quality_model(texts, marks, F.lit(False))).collect()
        assert len(scores) == count and {r.score for r in scores} <= {0.5}
        toxic = toxicity.toxicity_scores(texts, toxicity.toxicity_model(texts, marks, F.lit(False))).collect()
        assert len(toxic) == count and all(0 <= r.score < toxicity.REJECT_FROM for r in toxic)


def test_toxicity_is_learned_in_a_task(spark, monkeypatch):
    """Training in the driver's process would leave its memory there for all later jobs."""
    texts = spark.createDataFrame([(1, "made-up text"), (2, "another one")], "doc_id bigint, text string")
    marks = spark.createDataFrame([(1, 0), (2, 1)], "doc_id bigint, toxic int")

    def where_and_what(sample):
        return os.getpid(), len(sample.texts)

    monkeypatch.setattr(toxicity, "trained_reader", where_and_what)
    process, count = toxicity.toxicity_model(texts, marks, F.lit(False))
    assert process != os.getpid() and count == 2


def memory_taken(batches) -> float:
    """Most megabytes of Python and numpy in use while the batches are made and dropped."""
    tracemalloc.start()
    try:
        for _ in batches:
            pass
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_large_batches_take_little_memory():
    rng = np.random.default_rng(5)
    words = ["".join(chr(97 + c) for c in rng.integers(0, 26, 8)) for _ in range(20_000)]
    text = " ".join(words[i] for i in rng.integers(0, 20_000, 110_000))
    rest = pa.array([{"doc_id": i} for i in range(40)])
    rows = pa.RecordBatch.from_arrays([pa.array(range(40)), pa.array([text] * 40), rest, pa.array([None] * 40, pa.list_(pa.int32()))], names=["row_key", "text", "rest", "lines"])
    assert memory_taken(line_dedup.cut_lines(iter([rows]))) < 24
    model = toxicity.ToxicityModel(np.zeros((1 << toxicity.BITS, toxicity.VECTOR_SIZE), np.float32), AttentiveReader(2 * toxicity.VECTOR_SIZE), 0.0)
    letters = rng.integers(97, 123, 990_000).astype(np.uint8)
    letters[::9] = 32
    short = pa.array([letters[i : i + 10_000].tobytes().decode() for i in range(0, 990_000, 10_000)])
    assert memory_taken(toxicity.with_scores(iter([pa.RecordBatch.from_arrays([pa.array(range(99)), short], names=["row_key", "text"])]), model)) < 60
