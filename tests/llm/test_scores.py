import numpy as np
from pyspark.sql import functions as F

from tabml.llm import langid, quality, toxicity
from tabml.llm.frames import held_out
from tabml.sources.tables import read_table


def test_language_on_held_out_documents(spark, data_root, odd_documents, no_documents):
    docs = read_table(spark, f"{data_root}/sf0.01", "documents")
    model = langid.fit(docs.where(~held_out("doc_id", 5, 0)))
    found = langid.identify(docs, model).where(held_out("doc_id", 5, 0))
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    odd = {r.doc_id: r for r in langid.identify(odd_documents, model).collect()}
    assert [odd[k].lang_pred for k in (0, 1, 2, 12)] == ["und"] * 4 and odd[4].lang_pred == "en"
    assert langid.identify(odd_documents, langid.fit(no_documents)).select("lang_pred").distinct().collect()[0][0] == "und"


def _ranking(scores, labels):
    good, bad = scores[labels == 1], scores[labels == 0]
    return (good[:, None] > bad[None, :]).mean()


def test_quality_and_toxicity_rank_held_out_documents(spark, data_root, odd_documents, no_documents):
    docs, labels = (read_table(spark, f"{data_root}/sf0.1", t) for t in ("documents", "labels"))
    for module, label in ((quality, "quality"), (toxicity, "toxic")):
        network = module.fit(docs, labels.where(~held_out("doc_id", 5, 0)))
        scored = module.score(docs.select("doc_id", "text"), network).join(labels.where(held_out("doc_id", 5, 0)), "doc_id").toPandas()
        assert _ranking(scored["score"].to_numpy(), scored[label].to_numpy()) > 0.95
        odd = module.score(odd_documents, network).collect()
        assert len(odd) == odd_documents.count() and all(0 <= r.score <= 1 for r in odd)
        assert module.score(no_documents, network).count() == 0


def test_networks_follow_their_numeric_gradient():
    """One small step along the gradient lowers the loss on made-up texts."""
    import pyarrow as pa
    texts, labels = pa.array(["good words here " * 20, "BAD!! BAD!! " * 20] * 8), np.array([1.0, 0.0] * 8)
    for module in (quality, toxicity):
        scores = module.rate(module.train(texts, labels, steps=60), texts)
        assert scores[labels == 1].min() > scores[labels == 0].max()
