"""The pipeline over a few documents of which each stage has one to act on."""

import random

from tokenizers import Tokenizer

import corpus_pipeline
from popstrat.llm import packing
from popstrat.llm.tokens import tokenizer_file


def prose(seed, n=120):
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choice("aeioulnrst") for _ in range(rnd.randint(3, 8))) for _ in range(n))


def test_every_stage_takes_effect(spark, scratch):
    item = prose("item", 30)
    key = "Zx81kQ0pLm22vRt7"  # made up for the test
    texts = {
        1: prose(1),
        2: prose(2),
        3: prose(2).replace(" ", "  ", 3),  # a copy but for spaces
        4: prose(2) + " end",
        5: "too short",
        6: prose(6, 60) + " " + item + " " + prose(7, 60),
        7: prose(8, 60) + f' secret = "{key}" ' + prose(9, 60),
        8: None,
        9: "again and " * 100,
    }
    docs = spark.createDataFrame(
        [(i, t, "en", "host", len(t or "")) for i, t in texts.items()],
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    pieces = corpus_pipeline.run(spark, scratch).orderBy("sequence_id", "offset").collect()
    assert sorted({p.doc_id for p in pieces}) == [1, 2, 7]
    tokenizer = Tokenizer.from_file(tokenizer_file(packing.TOKENIZER))
    ids = {i: [x for p in pieces if p.doc_id == i for x in p.ids] for i in (1, 2, 7)}
    for i in (1, 2):
        assert ids[i] == [*tokenizer.encode(texts[i], add_special_tokens=False).ids, packing.END_ID]
    assert key.lower() not in tokenizer.decode(ids[7]).lower().replace(" ", "")

    for stage in corpus_pipeline.STAGES[:-1]:  # each returns the columns of documents
        assert sorted(stage[1](spark, docs, scratch).columns) == sorted(docs.columns)
