from functools import partial

import corpus_pipeline
from airledger.llm import queries
from airledger.session import run_concurrently
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, write_tables
from tests.support import collect_sorted

JOBS = [
    corpus_pipeline.run,
    queries.pack_documents,
    queries.score_toxicity,
    queries.group_near_duplicates,
    queries.scan_personal_data,
    queries.find_nearest_neighbours,
    queries.remove_recurring_lines,
    queries.find_benchmark_leaks,
    queries.export_token_ids,
    queries.predict_languages,
    queries.scan_secrets,
]


def test_each_stage_processes_previous_stage_output(spark, tmp_path, output):
    footer = "Subscribe to our newsletter"
    benchmark_text = generate_text(500, 30)
    pages = [(i, f"{generate_text(i, 60)}\n{footer}", "xx") for i in range(12)]
    rows_to_drop = [
        (20, footer),
        (21, generate_text(5, 60).upper()),
        (22, f"{generate_text(22, 60)} {benchmark_text}"),
        (23, "404"),
    ]
    data_dir = write_tables(
        tmp_path,
        documents=[*pages, *rows_to_drop, *EDGE_CASE_ROWS],
        benchmark=[(1, benchmark_text)],
    )
    packed_df = corpus_pipeline.run(spark, data_dir, output)

    docs_df = queries.read_corpus_table(spark, data_dir, "documents")
    remaining_ids = [doc_id for (doc_id,) in collect_sorted(docs_df, "doc_id")]
    for (name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [[-5, -4, -3, 23], [20], [-2, 21], [22]], strict=False
    ):
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        stage_df = spark.read.parquet(f"{output}/{name}")
        assert stage_df.dtypes == docs_df.dtypes
        assert [
            doc_id for (doc_id,) in collect_sorted(stage_df, "doc_id")
        ] == remaining_ids, name
    assert collect_sorted(
        stage_df.where(f"text LIKE '%{footer}' OR n_chars <> length(text)"), "doc_id"
    ) == [(0,)]
    assert [
        doc_id for (doc_id,) in collect_sorted(packed_df.where("piece = 0"), "doc_id")
    ] == remaining_ids


def test_empty_tables_produce_empty_results(spark, tmp_path):
    data_dir = write_tables(tmp_path)

    def collect_job_output(job):
        return job(spark, data_dir).collect()

    assert run_concurrently(
        spark, *(partial(collect_job_output, job) for job in JOBS)
    ) == [[]] * len(JOBS)
