"""The corpus pipeline on the small tables."""

import random

import corpus_pipeline


def test_stages_keep_the_columns_and_drop_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        docs = docs.checkpoint()
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] < counts[0]
    packed = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == counts[-1]


def test_no_repeated_line_loses_its_last_copy(spark, tmp_path):
    pick = random.Random(5)

    def line(n):
        return " ".join("".join(pick.choices("abcdefghij", k=6)) for _ in range(n))

    first, second = line(12), line(12)
    bodies = [line(150) for _ in range(12)]
    texts = {k: f"{bodies[k]}\n{first}\n{second}" for k in range(6)}
    texts[10] = bodies[6]                      # near copies; only the larger id holds the line
    texts[11] = f"{bodies[6]}\n{first}"
    texts[20] = f"{bodies[7]}\n{second}"       # near copies; only the smaller id holds the line
    texts[21] = bodies[7]
    texts[30] = texts[31] = bodies[8]          # copies without a repeated line
    docs = spark.createDataFrame([(k, t, len(t)) for k, t in texts.items()], "doc_id long, text string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for stage in (corpus_pipeline.drop_repeated_lines, corpus_pipeline.drop_near_duplicates):
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert sorted(kept) == [*range(6), 11, 20, 31]
    assert [sum(shared in t for t in kept.values()) for shared in (first, second)] == [1, 1]
