"""Every stage of the corpus pipeline on rows with missing and repeated ids and clashing columns, and all stages together."""

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline

EXTRA = "quality_score string, mix_slot string, row string, own string, judged string, place string"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder of tables with texts made up for the test: prose, copies of it, and rows of symbols."""
    random.seed(9)
    words = "the of and house river mountain considerable weather understanding green table morning to in it was".split()
    prose = lambda i: f"Text {i}. " + " ".join(random.choices(words, k=180)) + "."
    texts = [prose(i) for i in range(60)]
    rows = [(i, text) for i, text in enumerate(texts)] + [(1, prose("with a repeated id")), (None, prose("without an id")), (None, prose("without one too"))]
    rows += [(100, texts[5]), (5, texts[5]), (None, texts[6]), (101, "a ~ ^ " * 100), (102, None), (103, ""), (1, "a ~ ^ " * 101)]
    folder = tmp_path_factory.mktemp("corpus")
    documents = spark.createDataFrame([(key, text, "en", f"s{i % 3}", *"abcdef") for i, (key, text) in enumerate(rows)],
                                      f"doc_id long, text string, lang string, source string, {EXTRA}")
    documents.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(40)] + [(101, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def documents_of(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def rows_of(documents):
    return Counter(map(tuple, documents.collect()))


def test_rules_reject_rows_by_their_text(spark, corpus):
    documents = documents_of(spark, corpus)
    kept = pipeline.apply_quality_rules(spark, documents, corpus)
    assert kept.columns == documents.columns
    assert rows_of(kept) == Counter({r: n for r, n in rows_of(documents).items() if r[1] and "~" not in r[1]})


def test_one_of_each_group_of_copies_stays(spark, corpus):
    documents = documents_of(spark, corpus)
    kept = pipeline.drop_near_duplicates(spark, documents, corpus)
    texts = [r.text or "" for r in kept.collect()]
    assert kept.columns == documents.columns and len(texts) == len(set(texts))
    assert {t for t in texts if "Text" in t} == {r.text for r in documents.collect() if "Text" in (r.text or "")}


def test_other_stages_keep_rows(spark, corpus):
    documents = documents_of(spark, corpus)
    assert rows_of(pipeline.mix_by_source(spark, documents, corpus)) == rows_of(documents)
    kept = rows_of(pipeline.classify_quality(spark, documents, corpus))
    assert not kept - rows_of(documents) and sum(n for r, n in kept.items() if "Text" in (r[1] or "")) == 66


def test_all_stages(spark, corpus):
    packed = pipeline.run(spark, corpus)
    found = Counter(r.doc_id for r in packed.where("start = 0").collect())
    assert found == Counter({i: 1 for i in range(60) if i != 6}) + Counter({1: 1, None: 3})


@pytest.mark.parametrize("stage", [stage for _, stage in pipeline.STAGES], ids=[name for name, _ in pipeline.STAGES])
def test_stages_of_no_documents(spark, corpus, tmp_path, stage):
    documents_of(spark, corpus).limit(0).write.parquet(f"{tmp_path}/none")
    assert stage(spark, spark.read.parquet(f"{tmp_path}/none"), corpus).count() == 0
