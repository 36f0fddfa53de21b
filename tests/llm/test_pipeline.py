"""What each stage of the pipeline from documents to tokens does to the documents it gets."""

from corpus_pipeline import STAGES, run
from pyspark.sql import functions as F

from tests.llm.cases import documents, odd_texts, prose

CLEAN = [prose(k, 90 + k) for k in range(40)]
COPIES = [CLEAN[3], CLEAN[3].replace("\n", " "), CLEAN[5] + " and so on"]  # exact, in other lines, and nearly the same
JUNK = [" ".join(w + "$$$" for w in prose(k, 90).split()) for k in range(100, 106)]
# An address made up for the test.
PRIVATE = [prose(200 + k, 90) + f"\nwrite to reader{k}@mail.example.com" for k in range(5)]
TEXTS = CLEAN + COPIES + JUNK + PRIVATE + odd_texts()


def write(spark, folder, docs):
    docs.write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def test_every_stage_does_its_work(spark, tmp_path):
    docs = documents(spark, TEXTS)
    docs = docs.union(docs.where("doc_id = 7"))  # a repeated row
    folder, kept = write(spark, tmp_path, docs), {}
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        before, docs = docs, spark.read.parquet(f"{folder}/{name}")
        if name != "tokens":
            assert docs.columns == before.columns
        kept[name] = docs.collect()
    ids = {name: {r.doc_id for r in rows} for name, rows in kept.items()}

    junk, private = set(range(43, 49)), set(range(49, 54))
    assert set(range(43)) | private <= ids["quality rules"] and not ids["quality rules"] & junk
    assert set(range(40)) | private <= ids["near duplicates"] and not ids["near duplicates"] & {40, 41, 42}
    texts = {r.doc_id: r.text for r in kept["personal data"]}
    assert texts.keys() == ids["near duplicates"]
    assert all(texts[k] == TEXTS[k] for k in range(40)) and all(texts[k].endswith("write to <EMAIL>") for k in private)
    assert ids["source mixture"] <= ids["personal data"] and all(r.text == texts[r.doc_id] for r in kept["source mixture"])
    assert len(kept["tokens"]) == len(kept["source mixture"]) > 20
    digests = {r.doc_id: r.digest for r in spark.read.parquet(f"{folder}/source mixture").select("doc_id", F.sha2("text", 256).alias("digest")).collect()}
    assert all(r.decoded_sha256 == digests[r.doc_id] and len(r.ids) == r.n_tokens > 0 for r in kept["tokens"])


def test_a_run_without_documents(spark, tmp_path):
    assert run(spark, write(spark, tmp_path, documents(spark, TEXTS[:1]).limit(0))).count() == 0
