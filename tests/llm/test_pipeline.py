"""The corpus pipeline and its filters judge every row by its own text."""

from __future__ import annotations

import os
import random
from collections import Counter

import corpus_pipeline
from lakeloom.llm import passage_dedup
from lakeloom.llm.decontamination import drop_contaminated
from lakeloom.llm.passage_dedup import drop_repeated_passages
from lakeloom.llm.quality import keep_good


def prose(n: int, seed: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgh", k=pick.randint(2, 7))) for _ in range(n))


def junk(seed: int) -> str:
    """Made-up spam, which labelled examples mark as poor."""
    pick = random.Random(seed)
    return " ".join(pick.choice(["BUY!!!", "$$$", "WIN", "click>>", "###"]) for _ in range(60))


def corpus(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


def test_filters_judge_rows_that_repeat_or_lack_an_id(spark):
    passage = prose(30, 1)
    texts = [(None, passage), (None, prose(40, 2)), (7, f"{prose(5, 3)} {passage}"), (7, prose(40, 4))]
    docs = corpus(spark, [(i, text, "en", "made up", len(text)) for i, text in texts])
    kept = drop_contaminated(docs, spark.createDataFrame([(1, passage)], "item_id long, text string"))
    assert kept.columns == docs.columns
    assert sorted(r["text"] for r in kept.collect()) == sorted([texts[1][1], texts[3][1]])

    labelled = [(100 + i, prose(60, 100 + i) if i % 2 else junk(i)) for i in range(300)]
    unlabelled = [(None, junk(999)), (None, prose(60, 999)), (5, junk(998)), (5, prose(60, 998))]
    docs = corpus(spark, [(i, text, "en", "made up", len(text)) for i, text in labelled + unlabelled])
    labels = spark.createDataFrame([(i, (i - 100) % 2, 0) for i, _ in labelled], "doc_id long, quality int, toxic int")
    good = Counter(r["text"] for r in keep_good(docs, labels).collect())
    assert good == Counter(text for _, text in labelled + unlabelled if "$$$" not in text)


def test_passages_repeat_also_in_rows_that_repeat_or_lack_an_id(spark):
    passage = prose(60, 10)
    rows = [(i, f"{prose(20, 20 + k)} {passage} {prose(20, 50 + k)}") for k, i in enumerate([3, None, 1, 3, None])]
    got = drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r["id"], r["removed"]) for r in got) == {(1, 0): 1, (3, 60): 2, (None, 60): 2}
    assert all((1 in r["sources"]) == (r["removed"] > 0) for r in got)


def test_removed_words_are_those_of_all_repeated_passages(spark):
    """Made-up documents share pieces of each other, so parts of one passage stood first in different ones."""
    pick, texts = random.Random(12), {}
    for i in range(60):
        own = prose(pick.randint(20, 90), 1000 + i).split()
        for _ in range(pick.randint(0, 3) if texts else 0):
            other = texts[pick.choice(list(texts))]
            at, size = pick.randrange(max(len(other) - 20, 1)), pick.randint(20, 90)
            own[pick.randrange(len(own)):0] = other[at:at + size]
        texts[i] = own
    seen, expected = set(), {}
    for i, own in texts.items():
        windows = [tuple(own[k:k + 50]) for k in range(len(own) - 49)]
        expected[i] = len({k + j for k, window in enumerate(windows) if window in seen for j in range(50)})
        seen.update(windows)
    docs = spark.createDataFrame([(i, " ".join(own)) for i, own in texts.items()], "doc_id long, text string")
    got = {r["id"]: r["removed"] for r in drop_repeated_passages(docs).collect()}
    assert got == expected and sum(expected.values()) > 500


def test_passages_across_edits_are_compared_only_if_copies_share_the_edit(spark, monkeypatch):
    """Made-up copies of one text with an edited word in every 70."""
    tables, stored = {}, passage_dedup.stored
    monkeypatch.setattr(passage_dedup, "stored", lambda df, name: tables.setdefault(name, stored(df, name)))
    text = prose(600, 90).split()
    edited = [f"edit{k}" if k % 70 == 35 else word for k, word in enumerate(text)]
    for copies, compared in ((1, False), (2, True)):
        tables.clear()
        rows = [(i, " ".join(words)) for i, words in enumerate([text] + [edited] * copies)]
        got = {r["id"]: r for r in drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
        assert (tables["whole-passages"].count() > 0) == compared
        # Eight stretches between edits are long enough; those at the ends are not.
        assert got[1]["removed"] == 8 * 69 and got[1]["sources"] == [0]
    assert got[2]["removed"] == 600 and set(got[2]["sources"]) == {0, 1}


def test_a_phrase_repeated_over_and_over_makes_few_matches(spark, monkeypatch):
    """Made-up documents that repeat two words, some four times as often."""
    tables, stored = {}, passage_dedup.stored
    monkeypatch.setattr(passage_dedup, "stored", lambda df, name: tables.setdefault(name, stored(df, name)))
    matches = []
    for times in (100, 400):
        tables.clear()
        rows = [(i, f"{prose(30, 300 + i)} {'over again ' * times}{prose(30, 400 + i)}") for i in range(3)]
        got = {r["id"]: r for r in drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
        # The first document keeps the phrase once, the others not at all.
        assert {i: r["removed"] for i, r in got.items()} == {0: 2 * times - 2, 1: 2 * times, 2: 2 * times}
        assert all(r["sources"] == [0] for r in got.values())
        matches.append(tables["extended-matches"].count())
    assert matches[0] == matches[1] > 0


def test_pipeline_over_odd_rows(spark, tmp_path):
    passage = prose(40, 70)
    good = [prose(80, 200 + i) for i in range(150)]
    rows = [(i, text) for i, text in enumerate(good)] + [(1000 + i, junk(i)) for i in range(150)]
    rows += [(None, passage), (2000, passage), (2000, good[0]), (None, good[1] + " more"), (None, None), (3000, ""), (None, good[2])]
    corpus(spark, [(i, text, "en", "made up", len(text or "")) for i, text in rows]).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 1000), 0) for i, _ in rows[:300]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert "TOKENIZER_DIR" in os.environ
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    packed = {(r["doc_id"], r["doc_tokens"]) for r in pieces if r["start"] == 0}
    ids = Counter(i for i, _ in packed)
    assert all(ids[i] == 1 for i in range(3, 150)) and not any(1000 <= (i or 0) <= 2000 for i in ids if i != 2000)
    # Of each pair of copies one row is left, whatever its id; the benchmark passage is gone from all rows.
    assert sum(ids.values()) in (150, 151)


def test_pipeline_over_empty_tables(spark, tmp_path):
    corpus(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
