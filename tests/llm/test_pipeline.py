import corpus_pipeline
from shelfspark.llm.frames import store
from tests.compare import assert_rows_equal, collect_rows
from tests.llm import plain
from tests.llm.corpora import read_stored_rows


def test_each_stage_consumes_previous_stage_output(
    spark, sample_dir, tokenizer, monkeypatch
):
    stage_outputs, released_dfs = {}, []

    def store_and_record(df, name):
        return stage_outputs.setdefault(name, store(df, name))

    def collect_texts(name):
        return dict(sorted(collect_rows(stage_outputs[name].select("doc_id", "text"))))

    monkeypatch.setattr(corpus_pipeline, "store", store_and_record)
    monkeypatch.setattr(corpus_pipeline, "release", released_dfs.append)
    packed_df = corpus_pipeline.run(spark, sample_dir)
    assert [*released_dfs[1:], packed_df] == list(stage_outputs.values())
    filtered, line_deduped, near_deduped, decontaminated = (
        collect_texts(name) for name, _ in corpus_pipeline.PIPELINE_STAGES[:-1]
    )
    assert (
        1000
        > len(filtered)
        > len(line_deduped)
        > len(near_deduped)
        > len(decontaminated)
        > 600
    )

    line_dedup_results = zip(filtered, plain.line_dedup(filtered.values()))
    assert line_deduped == {
        doc_id: text for doc_id, (_, text) in line_dedup_results if text.strip()
    }
    assert stage_outputs["line_dedup"].filter("n_chars != length(text)").isEmpty()

    duplicate_groups = plain.near_duplicates(line_deduped.items(), 5, 80)
    assert near_deduped == {
        doc_id: line_deduped[doc_id]
        for doc_id, *_, is_kept in duplicate_groups
        if is_kept
    }

    benchmark_items = read_stored_rows(sample_dir, "benchmark", "item_id", "text")
    contamination_results = zip(
        near_deduped, plain.contamination(near_deduped.values(), benchmark_items)
    )
    assert decontaminated == {
        doc_id: near_deduped[doc_id]
        for doc_id, (_, n_hit, _) in contamination_results
        if not n_hit
    }

    token_counts = [
        (doc_id, len(tokenizer.encode(text).ids) + 1)
        for doc_id, text in decontaminated.items()
    ]
    assert_rows_equal(packed_df.groupBy("doc_id").sum("length"), token_counts)
