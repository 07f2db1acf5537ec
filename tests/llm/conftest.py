import pytest

#: Made-up rows with the cases that texts bring: null, empty, blank, one word, repeats, a very long one, other scripts.
SENTENCE = "the quick brown fox jumps over the lazy dog near the quiet river bank while seven small birds sing about rain "


@pytest.fixture(scope="session")
def odd_documents(spark):
    words = " ".join(f"word{k}" for k in range(400))
    texts = [None, "", "  \n", "one", SENTENCE, SENTENCE, SENTENCE * 40, words, words.replace("word200", "other"),
             words.upper(), "intro " + words[:2000] + " end", "ñandú 日本語 🙂 " * 30, "!!! ??? 123", "a" * 300_000]
    return spark.createDataFrame([(k, t, "en" if k % 2 else None, "made up", 7.0) for k, t in enumerate(texts)] + [(None, words, None, None, None)],
                                 "doc_id long, text string, lang string, bucket string, score double")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.where("false")
