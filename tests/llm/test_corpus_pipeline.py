from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline
from phonecredit.llm.mixing import mix_sources
from phonecredit.llm.queries import tokenizer_definition

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def row(doc_id, text, source="a"):
    return doc_id, text, "en", source, len(text)


def text_of(i):
    return " ".join(f"w{i}x{j}" for j in range(20))


def test_repeated_rows_are_kept_once(spark):
    rows = [row(1, text_of(1))] * 30 + [row(2, text_of(2)), row(3, text_of(1)), row(None, text_of(4)), row(None, text_of(5))]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter(map(tuple, kept.collect())) == Counter([rows[0], rows[30], *rows[32:]])


def test_mix_takes_repeated_and_unnamed_documents_as_often_as_planned(spark):
    rows = [row(1, text_of(1))] * 30 + [row(None, text_of(i), "b") for i in range(2, 12)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    mixed = Counter(r.text for r in corpus_pipeline.mix(spark, docs, "").collect())
    assert 30 <= mixed.pop(text_of(1)) <= 90
    planned = sum(r.copies for r in mix_sources(docs).where("source = 'b'").collect())
    assert sum(mixed.values()) == planned > 0


def test_mix_takes_named_documents_as_planned(spark):
    docs = spark.createDataFrame([row(i, text_of(i), "abc"[i % 3]) for i in range(60)], SCHEMA)
    planned = {r.doc_id: r.copies for r in mix_sources(docs).where("copies > 0").collect()}
    assert Counter(r.doc_id for r in corpus_pipeline.mix(spark, docs, "").collect()) == planned


def save(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_quality_stage_drops_rejected_rows_with_and_without_an_id(spark, scratch):
    good = " ".join(f"w{i}" for i in range(60))
    save(spark, scratch, "labels", [(1, 1, 0)], "doc_id long, quality int, toxic int")
    rows = [row(1, good), row(None, good), row(None, "too short"), row(3, None or ""), row(4, "a b c " * 30)]
    kept = corpus_pipeline.keep_good(spark, spark.createDataFrame(rows, SCHEMA), scratch)
    assert kept.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    assert Counter(map(tuple, kept.collect())) == Counter(rows[:2])


def test_line_stage_deletes_later_copies_only(spark):
    note = "a line of more than thirty characters, twice"
    docs = spark.createDataFrame([row(1, f"one\n{note}"), row(2, f"{note}\ntwo"), row(3, "three")], SCHEMA)
    kept = corpus_pipeline.drop_copied_lines(spark, docs, "")
    assert {r.doc_id: r.text for r in kept.collect()} == {1: f"one\n{note}", 2: "two", 3: "three"}


def test_whole_pipeline(spark, scratch):
    texts = {i: " ".join(f"w{i}x{j} of" for j in range(60)) for i in range(20)}
    rows = [row(i, t) for i, t in texts.items()] + [row(50, texts[3]), row(51, "too short"), row(None, texts[4] + " more")]
    save(spark, scratch, "documents", rows, SCHEMA)
    save(spark, scratch, "labels", [(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int")
    tokenizer = Tokenizer.from_str(tokenizer_definition())
    found = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in found} == {*texts, None}
    for r in found:
        assert tokenizer.decode(r.token_ids) == texts.get(r.doc_id, texts[4] + " more")
