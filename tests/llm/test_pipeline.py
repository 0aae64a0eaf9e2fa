"""The corpus pipeline on the smallest tables."""
import os

import corpus_pipeline


def test_stages(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    known = corpus_pipeline.keep_known_languages(spark, docs, folder)
    assert known.columns == docs.columns and known.count() >= 0.97 * docs.count()
    encoded = corpus_pipeline.run(spark, folder)
    assert encoded.columns == ["doc_id", "n_tokens", "ids"]
    assert encoded.where("length(ids) <> 4 * n_tokens or n_tokens = 0").count() == 0 < encoded.count()


def clashing(spark, texts):
    """Documents with columns named like those that the operators use."""
    names = ["score", "lang_pred", "n_lines", "n_dropped", "_id", "_keep", "_kept", "document"]
    rows = [(i, t, "en" if t and i % 2 else None, None, len(t or ""), *names) for i, t in enumerate(texts)]
    kinds = "doc_id long, text string, lang string, source string, n_chars long"
    return spark.createDataFrame(rows, f"{kinds}, {', '.join(f'{n} string' for n in names)}"), names


def test_stages_keep_own_columns_and_handle_nulls(spark):
    line = "This line is long enough to count and stands in every one of these documents."
    english = [f"{line}\nThe {w} was at the end of the road, and we went there in the morning." for w in "abcdefghij"]
    for texts in ([*english, None, "", "12 !"], [], [None]):
        docs, names = clashing(spark, texts)
        for name, stage in corpus_pipeline.STAGES[:-1]:
            found = stage(spark, docs, "")
            assert found.columns == docs.columns, name
            assert all(tuple(r[n] for n in names) == tuple(names) for r in found.collect()), name


def test_texts_in_languages_not_learned_go(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    polish = "Litwo! Ojczyzno moja! ty jesteś jak zdrowie. Ile cię trzeba cenić, ten tylko się dowie, kto cię stracił."
    others = [polish, "Все счастливые семьи похожи друг на друга.", "道可道，非常道。名可名，非常名。", "xq zjk wvq kzx qqj pxv jzz"]
    new = spark.createDataFrame([(-1 - i, t, None, "s", len(t)) for i, t in enumerate(others)], docs.schema)
    kept = corpus_pipeline.keep_known_languages(spark, docs.unionByName(new), "")
    assert kept.where("doc_id < 0").count() == 0
    lettered = docs.where(r"text rlike '\\p{L}'").count()
    assert kept.count() >= 0.99 * lettered
