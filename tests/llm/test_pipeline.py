"""End-to-end tests for the five-stage pipeline. The corpus, including its toxic content, is synthetic."""

from functools import partial
from random import Random

import corpus_pipeline
from tallyhouse.llm import staging
from tallyhouse.llm.queries import TRAINING_TOKENIZER
from tallyhouse.llm.shards import read_manifest
from tallyhouse.llm.token_files import read_token_files
from tests.llm import brute_force
from tests.llm.corpora import apply_random_edits, edge_case_rows, generate_text, table
from tests.support import assert_same_rows, stopping


def write_corpus(spark, data_dir, texts, toxic_ids, benchmark_texts):
    rows = [
        (*row, ["en", None][n % 2], ["web", "web", "books", None][n % 7 % 4])
        for n, row in enumerate(texts)
    ]
    tables = {
        "documents": table(
            spark, rows, "doc_id long, text string, lang string, source string"
        ),
        "labels": table(
            spark,
            [(n, int(n in toxic_ids)) for n, _ in texts if n and n % 5],
            "doc_id long, toxic int",
        ),
        "benchmark": table(
            spark, enumerate(benchmark_texts), "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_drops_expected_rows_and_passes_the_rest_downstream(
    spark, tmp_path, small_batches, monkeypatch
):
    rng = Random(1)
    benchmark_text = generate_text(rng, 20)
    clean = list(dict.fromkeys(edge_case_rows())) + [
        (n, generate_text(rng, 150)) for n in range(400)
    ]
    toxic = [
        (n, f"{generate_text(rng, 70)} wazzock {generate_text(rng, 70)} W4ZZOCK")
        for n in range(400, 450)
    ]
    duplicates = [clean[5]] + [
        (500 + n, apply_random_edits(rng, text, n % 3))
        for n, (_, text) in enumerate(clean[-30:])
    ]
    contaminated = [
        (n, f"{generate_text(rng, 60)} {benchmark_text}") for n in range(600, 610)
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        clean + toxic + duplicates + contaminated,
        dict(toxic),
        [benchmark_text],
    )
    stage_inputs = []

    def spy_on_stage(stage):
        return lambda spark, docs, *args: stage_inputs.append(
            (docs.dtypes, docs.collect())
        ) or stage(spark, docs, *args)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    index = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/tokens")

    _, *filtered, mixed = ([row[:2] for row in rows] for _, rows in stage_inputs)
    for actual_rows, expected_rows in zip(
        filtered,
        [clean + duplicates + contaminated, clean + contaminated, clean],
        strict=True,
    ):
        assert_same_rows(actual_rows, expected_rows)
    assert set(mixed) < set(clean) and len(mixed) > len(clean) / 3
    assert all(dtypes == stage_inputs[0][0] for dtypes, _ in stage_inputs)
    expected_index = [
        (doc_id, n_tokens, checksum)
        for doc_id, _, n_tokens, checksum in brute_force.build_token_index(
            mixed, TRAINING_TOKENIZER, 2
        )
    ]
    assert_same_rows(index.drop("start"), expected_index)
    assert_same_rows(
        index,
        read_token_files(read_manifest(spark, f"{tmp_path}/tokens"), with_ids=False),
    )


def test_checkpointed_stages_rerun_only_if_incomplete_or_input_changed(
    spark, tmp_path, monkeypatch
):
    data_dir = write_corpus(spark, tmp_path, [(n, "") for n in range(8)], [], [])
    stage_names = [*dict(corpus_pipeline.STAGES)]
    executed_stages = []

    def stub_stage(stage_index, spark, docs, *args):
        executed_stages.append(stage_names[stage_index])
        return docs.filter(docs.doc_id != stage_index)

    def run_pipeline():
        executed_stages.clear()
        output_rows = (
            corpus_pipeline.run(spark, data_dir, keep_stages=f"{tmp_path}/stages")
            .select("doc_id")
            .collect()
        )
        return executed_stages, sorted(doc_id for (doc_id,) in output_rows)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, partial(stub_stage, n)) for n, name in enumerate(stage_names)],
    )
    with stopping(staging, "overwrite_table", after=1, once_done=True):
        run_pipeline()
    assert run_pipeline() == (stage_names[1:], [5, 6, 7])
    assert run_pipeline() == (["token_ids"], [5, 6, 7])
    table(spark, [(1, "new item")], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet", "append"
    )
    assert run_pipeline() == (["decontamination", "mixing", "token_ids"], [5, 6, 7])
    table(spark, [(8, "late document")]).write.parquet(
        f"{data_dir}/documents.parquet", "append"
    )
    assert run_pipeline() == (stage_names, [5, 6, 7, 8])


def test_empty_corpus(spark, tmp_path, small_batches):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).collect()
        == []
    )
