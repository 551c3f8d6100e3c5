"""Stages of the corpus pipeline on small rows made up for the tests."""

import corpus_pipeline
from corpus_pipeline import keep_known_languages, keep_one_of_each_group

SCHEMA = "doc_id long, text string, lang string"


def words(n, name="word"):
    return [f"{name}{i}" for i in range(n)]


def test_documents_alike_at_four_fifths_count_as_near_duplicates(spark):
    """55 words make 51 shingles; a changed word leaves 46 of 56 in common, or 0.82, and two leave 41 of 61."""
    one, two = words(55), words(55)
    one[25] = two[15] = two[35] = "changed"
    docs = spark.createDataFrame([(i, " ".join(t), "en") for i, t in enumerate([words(55), one, two])], SCHEMA)
    assert sorted(r.doc_id for r in keep_one_of_each_group(spark, docs, "").collect()) == [0, 2]


def test_one_row_of_each_group_stays_among_repeated_rows(spark):
    """A table loaded twice, groups without any doc_id, and one doc_id with two alike texts."""
    a, b, c, d = (" ".join(words(80, name)) for name in "abcd")
    rows = [(1, a, "en"), (2, a + " more", "en"), (3, b, "en"), (None, c, "en"), (None, c + " more", "en"), (4, d, "en"), (4, d + " more", "en"), (None, b, "en"),
            (5, None, "en"), (6, " ", "en")]
    kept = keep_one_of_each_group(spark, spark.createDataFrame(rows + rows, SCHEMA), "").collect()
    assert sorted((r.text or "").split(" ")[0] for r in kept if (r.text or "").strip()) == ["a0", "b0", "c0", "d0"]
    assert {r.doc_id for r in kept} == {1, 3, None, 4, 5, 6} and len(kept) == 4 + 4


def test_documents_without_language_labels_stay(spark):
    rows = [(1, "amber birch cedar", None), (2, "123 456", None), (3, None, None), (4, "\u00e9t\u00e9", None)]
    kept = keep_known_languages(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert kept.columns == ["doc_id", "text", "lang"] and sorted(r.doc_id for r in kept.collect()) == [1, 4]


ODD = "doc_id long, text string, lang string, source string, `a.b` int, removed_lines string, row int, size string"


def odd_rows():
    """Prose, copies, nulls and empty texts, under column names that operators use themselves."""
    passage = "\n".join(" ".join(words(30, name)) for name in ("shared", "twice", "often"))
    rows = [(i, f"{' '.join(words(60, f'own{chr(97 + i)}'))}\n{passage}", None, f"s{i % 3}") for i in range(12)]
    rows += [(20, None, "en", None), (21, "", None, "s0"), (22, "  \n", None, "s1"), (23, "123 456", None, None), (None, "quite alone here", None, None)]
    return [(*r, 7, "mine", 8, "large") for r in rows + rows[:3]]


def test_stages_keep_columns_of_any_name(spark):
    docs = spark.createDataFrame(odd_rows(), ODD)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "a.b", "removed_lines", "row", "size"]
        assert {(r["a.b"], r["removed_lines"], r["row"], r["size"]) for r in docs.collect()} == {(7, "mine", 8, "large")}


def test_repeated_passages_stay_once(spark):
    left = corpus_pipeline.drop_repeated_lines(spark, spark.createDataFrame(odd_rows(), ODD), "").collect()
    assert sorted(r.doc_id for r in left if "twice0" in (r.text or "")) == [0, 0]  # a repeated row stays equal to its like
    assert len(left) == len(odd_rows()) and {r.doc_id for r in left if r.text is None} == {20}


def test_few_labels_drop_no_prose(spark):
    rows = [(i, " ".join(words(40, f"w{i}")), "en" if i < 3 else None) for i in range(300)] + [(999, "12 34", "en")]
    kept = keep_known_languages(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert {r.doc_id for r in kept.collect()} == set(range(300))


def test_whole_run_packs_what_is_kept(spark, tmp_path):
    spark.createDataFrame(odd_rows(), ODD).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert pieces and {r.doc_id for r in pieces} <= {*range(12), None}
    by_sequence = {}
    for r in pieces:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in by_sequence.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))] and sum(n for _, n in parts) <= 2048


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], ODD).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
