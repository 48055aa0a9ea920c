"""Language identification: held-out accuracy on stored documents, and odd rows."""

import pytest
from pyspark.sql import functions as F

from eddy.llm import language
from tests.support import data_dir


@pytest.fixture(scope="module")
def documents(spark):
    return spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "text", "lang")


@pytest.fixture(scope="module")
def models(documents):
    return language.train(documents.where(language.learning_part(F.col("doc_id"))))


def test_held_out_documents_get_their_language(documents, models):
    apart = documents.where(~language.learning_part(F.col("doc_id")) & F.col("lang").isNotNull())
    found = language.identify(apart, models, keep=("lang",)).agg(
        F.count("*").alias("rows"), F.avg((F.col("lang") == F.col("lang_pred")).cast("int")).alias("right"),
        F.avg(F.col("rejected").cast("int")).alias("rejected")).first()
    assert found["rows"] > 100
    assert found["right"] > 0.95
    assert found["rejected"] < 0.01


def test_texts_without_letters_are_undetermined_and_kept_columns_return(spark, models):
    texts = [None, "", " \n", "12 + 34 = 46", "the house and the garden of the old man were quiet that evening"]
    rows = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)] + [(None, None, None)],
                                 "doc_id long, text string, source string")
    found = language.identify(rows, models, keep=("text", "source")).collect()
    assert found[0].asDict().keys() == {"doc_id", "text", "source", "lang_pred", "score", "rejected"}
    by_id = {r["doc_id"]: r for r in found}
    assert [by_id[i]["text"] for i in range(5)] == texts
    assert all(by_id[i]["lang_pred"] == "und" and by_id[i]["score"] == 0 and by_id[i]["rejected"] for i in (0, 1, 2, 3, None))
    assert by_id[4]["lang_pred"] == "en" and 0 < by_id[4]["score"] <= 1
    assert language.identify(rows, models).columns == ["doc_id", "lang_pred", "score", "rejected"]
    assert language.identify(rows.limit(0), models).count() == 0


def test_without_labels_every_text_is_undetermined(spark):
    rows = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    assert language.identify(rows, language.train(rows)).first()["lang_pred"] == "und"
