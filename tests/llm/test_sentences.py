"""Removal of repeated sentence runs. The texts are made up for the tests."""

from shelfprice.llm.sentences import remove_repeated_sentences


def test_only_later_runs_are_removed(spark):
    passage = "One is here. Two is there! Three follows? "
    rows = [(1, "Start. " + passage + "End."), (2, passage + "Own text."), (2, passage + "Own text."), (3, None), (4, "One is here."), (5, "")]
    got = {(r["doc_id"], r["n_removed"], r["text"]) for r in remove_repeated_sentences(spark.createDataFrame(rows, "doc_id long, text string"), words=5).collect()}
    assert got == {(1, 0, rows[0][1]), (2, 3, "Own text."), (3, 0, ""), (4, 0, "One is here."), (5, 0, "")}


def test_short_sentences_do_not_match_by_chance(spark):
    long = " ".join(f"word{i}" for i in range(12)) + ". "
    rows = [(1, "Yes. No. Well. " + long * 2), (2, "Yes. No. Well. Something else."), (3, "New. " + long + long.upper())]
    got = {r["doc_id"]: r["n_removed"] for r in remove_repeated_sentences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: 0, 2: 0, 3: 2}
