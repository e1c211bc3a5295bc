import pytest

# made-up texts: plain, near copies, empty, white space only, very long, repeated words
PLAIN = [" ".join(f"w{(i * 7 + k * k) % 97}x{i % 5}" for k in range(60)) for i in range(12)]
TEXTS = [*PLAIN, PLAIN[0], PLAIN[0] + " more", PLAIN[1].upper(), None, "", " \n\t", "one", "one", "same " * 40, "Ünï cödé 漢字 <|endoftext|>",
         " ".join(f"long{k}" for k in range(5000))]


@pytest.fixture()
def documents(spark):
    """Odd texts beside plain ones, and columns whose names operators use themselves."""
    rows = [(i, text, None if i % 3 else "en", i, "mine") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING, n_words INT, kept STRING")


@pytest.fixture()
def no_documents(documents):
    return documents.where("doc_id < 0")
