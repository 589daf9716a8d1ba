import random

import pytest

import corpus_pipeline
from farelane.llm import bpe, queries
from farelane.llm.tables import store
from tests.compare import collect_sorted_rows
from tests.llm.made_up import create_documents_df, apply_random_edits, generate_text


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    """Return a directory with one synthetic benchmark item and an empty labels table."""
    item = (1, " ".join(f"secret{n}" for n in range(12)))
    benchmark_df = spark.createDataFrame([item], "item_id long, text string")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    labels_df = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_each_stage_takes_effect_and_preserves_schema(spark, data_dir):
    rng = random.Random(17)
    footer = generate_text(rng, 60)
    body = generate_text(rng, 5000)
    unique_text = generate_text(rng, 30)
    rewrapped_body = "\n".join(
        " ".join(body.split()[start : start + 50]) for start in range(0, 5000, 50)
    )
    leaked_text = " ".join(f"Secret{n}," for n in range(10))
    texts = [
        f"{body}\n{footer}",
        None,
        "",
        "too short",
        f"{unique_text}\n{apply_random_edits(rng, footer, 1)}",
    ]
    texts += [f"{rewrapped_body} {footer}", f"{generate_text(rng, 30)} {leaked_text}"]
    rows = [*enumerate(texts), (4, texts[4]), (None, generate_text(rng, 30))]
    input_df = create_documents_df(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )

    docs, doc_ids_by_stage = input_df, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        assert docs.filter("n_chars != length(text)").isEmpty()
        docs = store(stage(spark, docs, data_dir))
        doc_ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")]
        )
    assert doc_ids_by_stage == [
        [None, 0, 4, 4, 5, 6],
        [0, 4, 5, 6],
        [0, 4, 6],
        [0, 4],
        [0, 4],
    ]
    tokenizer = bpe.load_tokenizer(queries.TOKENIZER_FILE)
    assert collect_sorted_rows(docs.filter("doc_id = 4"), "ids") == [
        (tokenizer.encode(unique_text).ids,)
    ]


def test_pipeline_handles_empty_input(spark, data_dir):
    create_documents_df(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    result_df = corpus_pipeline.run(spark, data_dir)
    assert (
        result_df.columns == ["doc_id", "ids", "decoded", "n_tokens"]
        and result_df.isEmpty()
    )
