"""The whole corpus pipeline on a small table, stage by stage."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_take_effect(spark, documents, tmp_path):
    rng = random.Random(5)
    function = "the of and to in is that for".split()

    def prose(n=130, per_line=13):
        words = [rng.choice(function) if rng.random() < 0.4 else "".join(rng.choice("aeinorst") for _ in range(7))
                 for _ in range(n)]
        return "\n".join(" ".join(words[k:k + per_line]) for k in range(0, n, per_line))
    good = {k: prose() for k in range(40)}
    item = prose(40).replace("\n", " ")
    near = good[5].replace("\n", " ").replace(" the ", " The ", 1)
    rows = good | {100: good[3], 101: near, 102: good[7] + "\n" + item, 103: "$%& " * 100, 104: None, 105: "",
                   106: prose() + "\n" + item}
    documents(list(rows.items())).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # 106 has lost the benchmark item, a line that 102 has too; 102 has little else and goes.
    assert sorted(r.doc_id for r in out) == sorted([*good, 106])
    assert all(r.decodes_exactly and len(r.ids) == 4 * r.n_tokens for r in out)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).dtypes == docs.dtypes
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs.limit(0), str(tmp_path)).count() == 0
