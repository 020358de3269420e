"""How often whole texts are moved between executors where documents are dropped."""

import pytest

from revwatch.llm import decontamination
from revwatch.llm.decontamination import without_contaminated
from revwatch.llm.simhash import one_of_each_group


@pytest.fixture(autouse=True)
def plain_plans(spark):
    """Plans as for tables that are too large to broadcast."""
    names = ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")
    old = [spark.conf.get(name) for name in names]
    for name, value in zip(names, ("false", "-1")):
        spark.conf.set(name, value)
    yield
    for name, value in zip(names, old):
        spark.conf.set(name, value)


def text_shuffles(df):
    found, waiting = 0, [df._jdf.queryExecution().executedPlan()]
    while waiting:
        node = waiting.pop()
        names = [node.output().apply(k).name() for k in range(node.output().size())]
        found += node.nodeName() == "Exchange" and "text" in names
        waiting += [node.children().apply(k) for k in range(node.children().size())]
    return found


def test_near_duplicates_shuffle_texts_once(spark, scratch, texts):
    texts("a b c d", "e f g h", "A b c d").write.parquet(f"{scratch}/docs")
    kept = one_of_each_group(spark.read.parquet(f"{scratch}/docs"))
    assert text_shuffles(kept) == 1 and kept.count() == 2


@pytest.mark.parametrize(("most", "shuffles"), [(1, 0), (0, 1)])
def test_few_contaminated_documents_move_no_texts(spark, scratch, texts, monkeypatch, most, shuffles):
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", most)
    texts("an item here", None, "clean").write.parquet(f"{scratch}/docs")
    items = spark.createDataFrame([(1, "item here")], "item_id long, text string")
    kept = without_contaminated(spark.read.parquet(f"{scratch}/docs"), items)
    assert text_shuffles(kept) == shuffles and sorted(r.doc_id for r in kept.collect()) == [1, 2]
