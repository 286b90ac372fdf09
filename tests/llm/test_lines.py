"""Removal of shared lines, on texts made for the tests."""

from larder.llm.lines import without_shared_lines

NOTE = "This line is long enough to count as a shared one."


def _texts(frame):
    return {r.doc_id: (r.lines.text, r.lines.n_lines, r.lines.n_dropped) for r in frame.collect()}


def test_shared_lines_stay_in_the_last_document_only(spark):
    rows = [(i, f"own {i}\n\t {NOTE.upper() if i % 2 else NOTE} \r\n\nend") for i in range(1, 6)]
    rows += [(9, f"{NOTE}\n{NOTE}"), (10, NOTE + "?"), (11, "short\n"), (12, "Ä" + NOTE)]
    found = _texts(without_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert all(found[i] == (f"own {i}\n\nend", 4, 1) for i in range(1, 6))
    assert found[9] == (f"{NOTE}\n{NOTE}", 2, 0)
    assert (found[10], found[11], found[12]) == ((NOTE + "?", 1, 0), ("short\n", 2, 0), ("Ä" + NOTE, 1, 0))


def test_four_documents_are_too_few_however_often_they_repeat_a_line(spark):
    rows = [(i, "\n".join([NOTE] * 50)) for i in range(4)] * 2
    assert all(r.lines.n_dropped == 0 for r in without_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect())


def test_null_and_repeated_ids_and_clashing_columns(spark):
    rows = [(None, f"a\n{NOTE}"), (None, f"b\n{NOTE}"), (None, f"b\n{NOTE}"), (1, NOTE), (1, f"c\n{NOTE}"), (2, NOTE), (3, NOTE), (4, None), (5, "")]
    docs = spark.createDataFrame([(i, t, "x", "y", 0) for i, t in rows], "doc_id long, text string, lines string, digest string, place int")
    out = without_shared_lines(docs)
    assert sorted(out.columns) == sorted(docs.columns)
    kept = sorted((r.doc_id or 0, r.text or "", r.lines.text) for r in out.collect())
    assert kept == sorted([(0, f"a\n{NOTE}", "a"), (0, f"b\n{NOTE}", "b"), (0, f"b\n{NOTE}", "b"), (1, NOTE, ""), (1, f"c\n{NOTE}", "c"),
                           (2, NOTE, ""), (3, NOTE, NOTE), (4, "", ""), (5, "", "")])
    assert without_shared_lines(docs.limit(0)).count() == 0


def test_a_very_long_text_with_many_shared_lines(spark):
    many = "\n".join(f"{NOTE} {i}" for i in range(20_000))
    found = _texts(without_shared_lines(spark.createDataFrame([(i, f"{many}\nend {i}") for i in range(5)], "doc_id long, text string")))
    assert found[0] == ("end 0", 20_001, 20_000) and found[4][2] == 0
