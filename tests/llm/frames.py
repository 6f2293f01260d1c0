"""Small made-up documents for the corpus tests."""

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, sources=None, langs=None):
    """Rows of the documents table, numbered from 0, over a few partitions."""
    rows = [(i, text, langs[i] if langs else "en", sources[i] if sources else "web", len(text or ""))
            for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


def with_odd_rows(spark, docs):
    """The same rows with nulls in every column, a repeated row and extra columns named like results."""
    odd = spark.createDataFrame([(None, None, None, None, None), (7_000, None, "en", None, 0),
                                 (7_001, "", None, "web", 0), (7_002, "twice", "en", "web", 5),
                                 (7_002, "twice", "en", "web", 5)], DOCUMENTS)
    both = docs.unionByName(odd)
    for name in ("size", "found", "key", "score", "n_words", "document", "block", "target", "label", "other", "print",
                 "line", "lines", "spans", "n_hit", "time"):
        both = both.selectExpr("*", f"'extra' as {name}")
    return both
