"""The whole pipeline on a few made-up documents."""

import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from contrail.llm.packing import END_ID
from contrail.llm.queries import vocabulary


def test_stages_keep_clean_documents(spark, tmp_path):
    rng = random.Random(4)
    parts = "the of and ing er tion es re in an st on th ea ou".split()

    def prose(n):
        return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n))

    item, twin = prose(30), prose(120)
    texts = [prose(80), f"{twin} end", twin, f"{prose(50)} {item} {prose(50)}", f"{prose(60)} me@example.org {prose(9)}", "x " * 90, None]
    rows = [(k, text, "en", "s", len(text or "")) for k, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, kept = documents, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == documents.columns
        kept.append(sorted(r.doc_id for r in docs.collect()))
    assert kept == [[0, 1, 2, 3, 4], [0, 1, 3, 4], [0, 1, 4], [0, 1, 4]]
    changed = {r.doc_id: r for r in docs.collect()}
    assert changed[0].text == texts[0] and " [EMAIL] " in changed[4].text and changed[4].n_chars == len(changed[4].text)
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {0, 1, 4} and len({r.sequence_id for r in packed}) == 1
    encode = Tokenizer.from_file(vocabulary()).encode
    for row in packed:
        ids = encode(changed[row.doc_id].text, add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == [*ids, END_ID]
