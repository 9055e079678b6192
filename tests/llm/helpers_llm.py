"""Small document tables that the corpus tests build."""

DOCS = "doc_id long, text string, lang string, source string, n_chars long, distance double, keys string"


def documents(spark, texts):
    """Documents with ids from 0, and with two extra columns named like the operators' own."""
    rows = [(i, t, "en", "s", None if t is None else len(t), 1.0, "k") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def prose(rng, words, vocabulary=2000):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))
