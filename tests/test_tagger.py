import pyarrow as pa

from inkmask.learning import tagger


def test_weights_are_densified_once_across_batches(spark, monkeypatch):
    dense_calls, original_dense = [], tagger._dense
    monkeypatch.setattr(
        tagger,
        "_dense",
        lambda table: dense_calls.append(table) or original_dense(table),
    )
    weights = pa.table({"slot": [1], "O": [1.0], "B-PER": [0.0], "I-PER": [0.0]})
    recognizer = tagger.WordTagger(spark, weights).word_recognizer()
    for _ in range(3):
        assert recognizer.find(pa.array(["two words"])).flatten().field(
            "label"
        ).to_pylist() == ["O", "O"]
    assert len(dense_calls) == 1
