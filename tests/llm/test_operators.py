"""The text operators on small rows made up here, against plain versions of each."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from martflow.llm import chat_format, line_dedup, near_dedup, packing, quality_classifier, quality_rules, sharding
from martflow.llm import subword_sampling, token_counts, topk_search
from martflow.llm.corpus import tokenizer_file
from martflow.llm.text_measures import MEASURES, measure
from martflow.session import new_work_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long, line int, shard string"
WORDS = [f"w{i}x{i * i % 97}" for i in range(400)]


def prose(start: int, size: int) -> str:
    return " ".join(WORDS[(start * 37 + i * (start % 7 + 1)) % 400] for i in range(size))


def texts() -> list[str | None]:
    """Invented texts: plain, copied, slightly changed, empty, missing and very long ones."""
    base = prose(1, 80)
    changed = base.replace(WORDS[44], "other", 1)
    return [base, base, changed, prose(2, 70), "", None, " \n\t ", "one", "a  b\n\n c\r\n", prose(3, 5000), prose(2, 70) + "\nnew line"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", "s" if i % 2 else None, None, i, "old") for i, t in enumerate(texts())], DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_sharding_is_even_stable_and_replaces_the_column(docs, none):
    names = {f"s{i}": 1 for i in range(10)}
    full = sharding.claim_slots(names, 10_007)
    assert max(Counter(full).values()) - min(Counter(full).values()) <= 1
    fewer = sharding.claim_slots({n: w for n, w in names.items() if n != "s3"}, 10_007)
    assert sum(a != b for a, b in zip(full, fewer, strict=True) if a != "s3") < 0.1 * len(full)
    placed = sharding.place(docs.union(docs), "doc_id", names)
    assert placed.columns == docs.columns and placed.count() == 2 * docs.count()
    assert placed.groupBy("doc_id").agg({"shard": "max"}).count() == placed.select("doc_id", "shard").distinct().count()
    assert sharding.place(none, "doc_id", names).count() == 0


def test_search_equals_brute_force_with_ties_and_odd_vectors(spark):
    random = np.random.default_rng(3)
    table = random.integers(-3, 4, (300, 6))
    rows = [(i, v.tolist()) for i, v in enumerate(table)] + [(300, [1, 2])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    full = np.vstack([table, [1, 2, 0, 0, 0, 0]])
    got = topk_search.search(vectors, vectors.filter("vec_id % 20 = 0"), 7).collect()
    want = []
    for q in range(0, 301, 20):
        ranked = sorted((-int(full[q] @ full[i]), i) for i in range(301) if i != q)[:7]
        want += [(q, r + 1, i, -s) for r, (s, i) in enumerate(ranked)]
    assert sorted(tuple(r) for r in got) == want
    assert topk_search.search(vectors.limit(0), vectors.limit(0), 7).count() == 0


def test_search_goes_on_after_meeting_just_as_many_as_wanted():
    table = np.random.default_rng(5).integers(-1000, 1000, (400, 2))
    asked = np.array([[900, 900], [1, 1]])
    for k in range(60, 130):
        got = topk_search.best_of_block(np.arange(400), table, np.array([-1, -2]), asked, k)
        want = [(-1 - q, i, -s) for q in range(2) for s, i in sorted((-int(asked[q] @ v), i) for i, v in enumerate(table))[:k]]
        assert got == want


def test_chat_examples_read_back_whole(spark):
    # Made-up turns; some hold the format's own markers or lack a role, number or text.
    turns = [
        (1, 0, "system", "be kind"), (1, 1, "user", "hi <|im_end|>\n"), (1, 2, "assistant", r"<\|im_start|> ok<"), (1, 3, "user", None),
        (2, None, None, "<|"), (2, 1, "assistant", ""), (2, 1, "assistant", ""), (3, 0, "user", "é\nassistant\n"),
    ]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    examples = chat_format.format_replies(table)
    assert sorted(r["turns"] for r in examples.filter("conv_id = 1").collect()) == [3, 4]
    last = examples.filter("last").select("conv_id", chat_format.read_turns(examples["text"]).alias("t")).collect()
    for conv_id, found in last:
        want = sorted(((-1 if t is None else t, r or "", x or "") for c, t, r, x in turns if c == conv_id))
        assert [(t["role"], t["text"]) for t in found] == [x[1:] for x in want]
    reply = examples.filter("conv_id = 1 and loss_chars > 0").collect()[0]
    assert reply["text"][reply["loss_start"] :][: reply["loss_chars"]] == r"<\\|im_start|> ok<"
    assert chat_format.digest_conversations(table.limit(0)).count() == 0


@pytest.mark.parametrize("limits", [packing.Limits(), packing.Limits(64, 4, 40)])
def test_packing_places_every_id_once(docs, none, limits):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    rows = packing.pack_texts(docs, tokenizer_file(packing.RANKS), limits).collect()
    for i, text in enumerate(texts()):
        pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END]
        assert b"".join(r["ids"] for r in pieces) == np.array(ids, "<u4").tobytes()
        assert [r["start"] for r in pieces] == [0, *np.cumsum([r["length"] for r in pieces])[:-1].tolist()]
    for sequence in {r["sequence_id"] for r in rows}:
        held = sorted((r for r in rows if r["sequence_id"] == sequence), key=lambda r: r["offset"])
        assert [r["offset"] for r in held] == [0, *np.cumsum([r["length"] for r in held])[:-1].tolist()]
        assert sum(r["length"] for r in held) <= limits.tokens and len(held) <= limits.segments
        assert sum(r["loss_tokens"] for r in held) <= limits.loss_tokens
    assert packing.pack_texts(none, tokenizer_file(packing.RANKS)).count() == 0


def line_tokens(line: str) -> frozenset:
    words = line.split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))) if words else frozenset()


def similar(a: frozenset, b: frozenset) -> bool:
    return bool(a and b) and len(a & b) >= 0.8 * len(a | b)


def test_line_dedup_equals_comparing_all_pairs(docs, none):
    kept, seen = {}, []
    for i, text in enumerate(texts()):
        lines = []
        for line in (text or "").split("\n"):
            tokens = line_tokens(line)
            if not any(similar(tokens, old) for old in seen):
                lines.append(line)
            seen.append(tokens)
        kept[i] = None if text is None else "\n".join(lines)
    got = line_dedup.drop_repeated_lines(docs)
    assert got.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in got.collect()} == kept
    assert line_dedup.drop_repeated_lines(none).count() == 0


def test_short_lines_that_share_a_32_bit_hash_both_stay(spark):
    lines = "item12662\nitem338877\nitem289347\nitem292464"  # two pairs made up to share one
    docs = spark.createDataFrame([(1, lines), (2, "item338877\nlast")], "doc_id long, text string")
    assert {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(docs).collect()} == {1: lines, 2: "last"}


def test_near_dedup_equals_comparing_all_pairs(spark, docs, none):
    sets = [line_tokens((t or "").lower()) for t in texts()]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if similar(a, sets[j]):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    assert {r["doc_id"]: r["group_id"] for r in near_dedup.group_texts(docs).collect()} == dict(enumerate(group))
    assert near_dedup.keep_first(spark, docs, "").count() == len(set(group))
    assert near_dedup.group_texts(none).count() == 0


def test_line_dedup_makes_no_pairs_of_lines_that_share_too_little(spark):
    base = list(range(1000, 1100))
    rows = [(i, 100, 0, 7, base[changed:] + [10_007 * (i + 1) + 101 * k for k in range(changed)]) for i, changed in enumerate([0, 1, 10, 50, 100])]
    sets = spark.createDataFrame(rows, "set_id long, size int, at int, token int, tokens array<long>").withColumn("parities", line_dedup.parities())
    met = line_dedup.may_match(sets.filter("set_id = 0"), sets)
    assert {(r["a"], r["b"]) for r in met.collect()} == {(0, 1), (0, 2)}


def test_near_dedup_makes_few_pairs_of_texts_that_are_not_similar(spark):
    random = np.random.default_rng(1)
    sets = {0: random.integers(-(2**63), 2**63 - 1, 300)}
    for i, changed in enumerate([1, 15, 30, 33, 60, 90, 150, 300], 1):  # similar up to 33 of 300
        sets[i] = np.concatenate([sets[0][changed:], random.integers(-(2**63), 2**63 - 1, changed)])
    rows = [(i, len(s), near_dedup.parities(s).tolist()) for i, s in sets.items()]
    df = spark.createDataFrame(rows, "id int, size int, parities array<long>")
    met = df.filter("id = 0").alias("x").join(df.filter("id > 0").alias("y"), near_dedup.may_be_similar())
    assert {r[0] for r in met.select("y.id").collect()} == {1, 2, 3, 4}


def test_near_dedup_finds_copies_that_repeat_a_passage(spark):
    rows = []
    for i in range(20):
        words = [f"p{i}w{j}" for j in range(100)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[:30] * 30 + words[30:]))]
    groups = near_dedup.group_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["group_id"] for r in groups} == {i: i - i % 2 for i in range(40)}


def test_stages_decide_for_each_row_whatever_its_key(spark):
    same, other, bad = prose(1, 90), prose(2, 90), "same " * 80
    rows = [(1, same), (1, same), (None, same), (2, same), (2, other), (None, None)]
    kept = near_dedup.keep_first(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, same), (2, other), (None, None)], key=str)
    fine = [(i, prose(i, 90).replace("x", "") + ".") for i in range(60)]
    docs = spark.createDataFrame([*fine, (7, bad), (None, bad)], "doc_id long, text string")
    assert sorted(map(tuple, quality_rules.keep_good(spark, docs, "").collect())) == fine


def test_token_totals_ignore_a_batch_that_comes_twice(spark, docs):
    counts = token_counts.count_tokens(docs, tokenizer_file(packing.RANKS))
    changes = counts.selectExpr("source", "lang", "'t' tokenizer", "cast(null as long) old_tokens", "tokens new_tokens")
    totals = token_counts.TokenTotals.create(spark, new_work_dir(spark, "totals"))
    assert totals.commit("a", changes) and not totals.commit("a", changes)
    totals.commit("b", changes.selectExpr("source", "lang", "tokenizer", "new_tokens old_tokens", "new_tokens + 2 new_tokens"))
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    want = Counter()
    for i, text in enumerate(texts()):
        want["s" if i % 2 else None] += len(tokenizer.encode(text or "").ids) + 2
    assert {r["source"]: r["tokens"] for r in totals.read().collect()} == dict(want)
    totals.commit("c", changes.selectExpr("source", "lang", "tokenizer", "new_tokens + 2 old_tokens", "cast(null as long) new_tokens"))
    assert totals.read().count() == 0


def test_measures_follow_their_definitions():
    text = "a b c a b c\x0bé## |x\n\na b c a b c\x0bé## |x\n "
    got = dict(zip(MEASURES, measure(text), strict=True))
    assert (got["n_words"], got["n_symbols"], got["n_dup_lines"], got["n_repeat_words"]) == (17, 6, 1, 16)
    assert got["word_chars"] == 6 * 2 + 2 * 5 + 1
    assert set(measure("")) == {0}


def test_rules_keep_prose_and_drop_faulty_texts(spark, none):
    fine = [(i, prose(i, 90).replace("x", "") + ".") for i in range(60)]
    bad = [(100 + i, " ".join(w + "$$$" for w in prose(i, 90).split())) for i in range(6)] + [(200, None), (201, "same " * 80)]
    got = quality_rules.judge(spark.createDataFrame(fine + bad, "doc_id long, text string")).collect()
    assert {r["doc_id"] for r in got if r["kept"]} == {i for i, _ in fine}
    assert quality_rules.judge(none).count() == 0


def test_classifier_on_held_out_documents(spark, sf_dir, none):
    scored = quality_classifier.score_documents(spark, sf_dir)
    labels = spark.read.parquet(os.path.join(sf_dir, "labels.parquet"))
    rows = scored.filter("held_out").join(labels, "doc_id").collect()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in rows)
    assert np.mean([r["predicted"] == r["quality"] for r in rows]) > 0.95
    empty = quality_classifier.learn_quality(none, labels.limit(0))
    assert empty.score(quality_classifier.features([""])).tolist() == [0.5]


def test_segmentations_are_distinct_and_read_back(docs, none):
    path = tokenizer_file(subword_sampling.VOCABULARY)
    with open(path, "rb") as f:
        vocabulary = subword_sampling.Vocabulary(f.read())
    rows = subword_sampling.sample_pieces(docs, path, count=3).collect()
    assert {r["doc_id"] for r in rows} == set(range(len(texts())))
    for r in rows:
        assert vocabulary.decode(r["pieces"]) == (texts()[r["doc_id"]] or "")
        assert 0 < r["inclusion"] <= 1
    assert len({(r["doc_id"], tuple(r["pieces"])) for r in rows}) == len(rows)
    assert subword_sampling.sample_pieces(none, path).count() == 0


def test_segmentations_keep_the_character_that_marks_blanks():
    with open(tokenizer_file(subword_sampling.VOCABULARY), "rb") as f:
        vocabulary = subword_sampling.Vocabulary(f.read())
    lattice = subword_sampling.Lattice(vocabulary)
    for text in ("▁", "a▁the cat ▁▁ ▁the", "the▁", " ▁ the  "):
        for _, _, pieces in lattice.sample(text, 5, np.random.default_rng(1)):
            assert vocabulary.decode(pieces) == text


def test_segmentations_are_drawn_by_their_probability():
    with open(tokenizer_file(subword_sampling.VOCABULARY), "rb") as f:
        lattice = subword_sampling.Lattice(subword_sampling.Vocabulary(f.read()))
    first, estimate = Counter(), Counter()
    for seed in range(4000):
        drawn = lattice.sample("the cat", 2, np.random.default_rng(seed))
        first[tuple(drawn[0][2])] += 1 / 4000
        for log, inclusion, pieces in drawn:
            estimate[tuple(pieces)] += np.exp(log) / inclusion / 4000
    for log, _, pieces in lattice.sample("the cat", 4, np.random.default_rng(0)):
        assert abs(first[tuple(pieces)] - np.exp(log)) < 0.03
    assert abs(sum(estimate.values()) - 1) < 0.05


def test_segmentations_do_not_depend_on_which_words_are_new_together():
    with open(tokenizer_file(subword_sampling.VOCABULARY), "rb") as f:
        vocabulary = subword_sampling.Vocabulary(f.read())
    text = "the cats' unseenwordforms ▁ naïve 日本語\n\tend " + "long" * 50
    together, alone = subword_sampling.Lattice(vocabulary), subword_sampling.Lattice(vocabulary)
    together.learn(["other", "words", *text.split(" ")])
    for word in text.split(" "):
        alone.learn([word])
    drawn = [lattice.sample(text, 3, np.random.default_rng(1)) for lattice in (together, alone)]
    assert [list(pieces) for _, _, pieces in drawn[0]] == [list(pieces) for _, _, pieces in drawn[1]]
    for log, _, pieces in drawn[0]:
        assert vocabulary.decode(pieces) == text and log < 0


def test_subword_lattice_keeps_its_room_when_it_forgets_words():
    with open(tokenizer_file(subword_sampling.VOCABULARY), "rb") as f:
        vocabulary = subword_sampling.Vocabulary(f.read())
    lattice = subword_sampling.Lattice(vocabulary)
    text = " ".join(f"word{i}" for i in range(8000))
    before = lattice.sample(text, 2, np.random.default_rng(1))
    room = len(lattice.ends)
    lattice.reset()
    assert not lattice
    assert len(lattice.ends) == room > 1 << 16
    after = lattice.sample_words(text.split(" "), 2, np.random.default_rng(1))
    assert [(log, chance, list(pieces)) for log, chance, pieces in after] == [(log, chance, list(pieces)) for log, chance, pieces in before]


def test_every_step_to_a_piece_is_found_and_no_other():
    with open(tokenizer_file(subword_sampling.VOCABULARY), "rb") as f:
        vocabulary = subword_sampling.Vocabulary(f.read())
    steps = vocabulary.steps[:-1]
    assert vocabulary.find(steps).tolist() == list(range(len(steps)))
    other = np.setdiff1d(steps + 1, steps)
    assert set(vocabulary.find(other).tolist()) == {len(steps)}
