"""Held-out accuracy of the classifiers, and their edges."""

import pytest
from pyspark.sql import functions as F

from revwatch.llm.quality_model import document_quality
from revwatch.llm.queries import in_fold, quality_scores, toxicity_scores
from revwatch.llm.toxicity import document_toxicity, figures
from revwatch.sources.tables import read_table


@pytest.mark.parametrize(("job", "label"), [(quality_scores, "quality"), (toxicity_scores, "toxic")])
def test_held_out_documents_are_judged_well(spark, data_root, job, label):
    folder = f"{data_root}/sf0.1"
    judged = job(spark, folder).join(read_table(spark, folder, "labels"), "doc_id").filter("held_out")
    right = judged.agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0]
    assert right > 0.95


@pytest.mark.parametrize("operator", [document_quality, document_toxicity])
def test_scores_exist_without_labels_and_for_odd_texts(spark, texts, odd_texts, operator):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = operator(texts(*odd_texts), labels, in_fold(3, 1)).collect()
    assert len(rows) == len(odd_texts) and all(0 <= r.score <= 1 for r in rows)


def test_figures_of_a_text_equal_plain_counts(spark):
    """Made-up rude and harmless texts, counted by hand."""
    said = ["You idiot, go away!", "A fine day.", "what an 1d10t he is", "", None, "SHOUT at the moron and then you"]
    docs = spark.createDataFrame([(t,) for t in said], "text string")
    got = [r.f for r in docs.select(figures(F.col("text"), []).alias("f")).collect()]
    assert [f.insults for f in got] == [1, 0, 1, 0, 0, 1]
    assert [f.nearness for f in got] == [0.5, 0, 0, 0, 0, 0.25]
    for text, f in zip(said, got):
        size = max(1, len(text or ""))
        assert f.capitals == pytest.approx(sum(c.isupper() for c in text or "") / size)
        assert f.punctuation == pytest.approx(sum(not c.isalnum() and not c.isspace() for c in text or "") / size)
        assert f.insult_rate == pytest.approx(f.insults / max(1, len((text or "").split())))
