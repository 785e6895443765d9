"""Large ids keep their exact value beside a null one in every operator; all texts are made up."""

import pytest

from riskframe.llm.class_model import score, train
from riskframe.llm.decontamination import benchmark_passages
from riskframe.llm.licenses import license_report
from riskframe.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from riskframe.llm.packing import pack_documents
from riskframe.llm.page_text import main_text
from riskframe.llm.personal_data import personal_data_report
from riskframe.llm.repetition import repetition_report

IDS = [2 ** 60 + 1, 2 ** 60 + 2, None]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, f"a made up text number {n} with ten or more plain words", 77, "x") for n, i in enumerate(IDS)]
    return spark.createDataFrame(rows, "doc_id long, text string, copy_ long, url string").coalesce(1)


@pytest.mark.parametrize("operator", [
    license_report, near_duplicate_groups, pack_documents, personal_data_report, repetition_report,
    lambda docs: score(docs, train(docs)),
    lambda docs: main_text(docs, "doc_id", "url", "text"),
    lambda docs: benchmark_passages(docs, docs.withColumnRenamed("doc_id", "item_id")),
])
def test_ids_are_exact(docs, operator):
    assert {r["doc_id"] for r in operator(docs).collect()} == set(IDS)


def test_no_column_name_is_reserved(docs):
    assert {r["copy_"] for r in drop_near_duplicates(docs).collect()} == {77}
