from collections import Counter

from respira.llm.mixing import mix_sources, take_copies


def test_copies_of_tables_with_any_column_names(spark):
    """Repeated rows are taken as often as each other, and names used by the plan are no trouble."""
    docs = spark.createDataFrame(
        [(i, f"w{i} " * (1 + i % 9), f"s{i % 3}", "a", "b", "c") for i in range(200)] + [(7, "w7 " * 8, "s1", "a", "b", "c")] * 2,
        "doc_id long, text string, source string, copies string, part_words string, doc string")
    plan = mix_sources(spark, docs).cache()
    taken = take_copies(docs, plan)
    assert taken.columns == docs.columns
    rows = taken.collect()
    assert {(r.copies, r.part_words, r.doc) for r in rows} == {("a", "b", "c")}
    assert {(r.doc_id, r.text) for r in rows} <= {(r.doc_id, r.text) for r in docs.collect()}
    got, planned = Counter(r.doc_id for r in rows), {r.doc_id: r for r in plan.collect()}
    assert all(got[i] - r.copies in ((0, 1) if r.part_words else (0,)) for i, r in planned.items() if i != 7)
    assert got[7] % 3 == 0
    for source in ("s0", "s1", "s2"):
        own = [r for i, r in planned.items() if r.source == source and i != 7]
        assert abs(sum(got[r.doc_id] * r.size - r.taken for r in own)) < 9
