"""The corpus pipeline on a small made-up corpus."""

import corpus_pipeline


def test_stages_take_effect(spark, scratch_dir):
    english = "the cat sat on the mat and looked at the other cats in the long garden behind the house"
    rows = [(0, english, "en", "a"), (1, english.replace(" ", "  "), "en", "a"), (2, "?!", None, "a"), (3, None, "en", "a")]
    rows += [(i, f"le chat numéro {i} est dans la maison avec {i * 7} autres chats", "fr", "b") for i in range(4, 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch_dir)
        assert docs.columns == ["doc_id", "text", "lang", "source"], name
        kept.append({r.doc_id for r in docs.collect()})
    assert kept[0] == {0, 1, *range(4, 40)}
    assert kept[1] == kept[2] == {0, *range(4, 40)}
    assert kept[3] <= kept[2]
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, scratch_dir)
    assert encoded.count() == docs.count() and encoded.filter("n_tokens = 0").count() == 0


def test_documents_get_the_language_that_the_model_finds(spark, scratch_dir):
    """Made-up sentences in two languages; one has no label, one a wrong label."""
    rows = [(i, f"the cat number {i} is in the house with {i * 7} other cats", "en", "a") for i in range(60)]
    rows += [(i, f"le chat numéro {i} est dans la maison avec {i * 7} autres chats", "fr", "b") for i in range(60, 120)]
    rows[5], rows[70] = (*rows[5][:2], None, "a"), (*rows[70][:2], "en", "b")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = corpus_pipeline.identify_languages(spark, docs, scratch_dir)
    assert {r.doc_id: r.lang for r in found.collect()} == {i: "en" if i < 60 else "fr" for i in range(120)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1  # each text is read by the model once
